"""SentencePiece ids and spans against the library's own, for several normalisations."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from shopstar.llm.pieces import Pieces, decoded, default_model, document_pieces, encoded, message_fields

#: Characters that normalisation changes, joins or drops, made up into texts without meaning.
CHARACTERS = ["a", "b", " ", "  ", "\t", "\n", "é", "é", "が", "①", "ｆ", "漢", "😀", "▁", " ", "ﾊﾟ", "the", "ing", "\x00", "​", "½", "<s>", "<0x0A>", "ﷺ", "̈́", "　"]


def texts() -> list[str | None]:
    rng = random.Random(3)
    return ["", " ", "   ", None, "a", "a ", " a", *("".join(rng.choice(CHARACTERS) for _ in range(rng.randint(1, 40))) for _ in range(300)), "x" * 2000, "ab c " * 20_000, " " * 50_000]


def with_rule(rule: str, trims: bool, prefix: bool) -> bytes:
    """The default model with another normalisation."""
    with open(default_model(), "rb") as f:
        kept = b"".join(encoded for field, _, encoded in message_fields(f.read()) if field != 3)
    spec = SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=prefix, remove_extra_whitespaces=trims, escape_whitespaces=True).serialized_normalizer_spec()
    size, n = b"", len(spec)
    while n > 127:
        size, n = size + bytes([n & 127 | 128]), n >> 7
    return kept + b"\x1a" + size + bytes([n]) + spec


@pytest.mark.parametrize("rule", ["identity", "nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("trims", [False, True])
@pytest.mark.parametrize("prefix", [False, True])
def test_ids_and_spans_equal_the_librarys(rule, trims, prefix):
    model = with_rule(rule, trims, prefix)
    library = SentencePieceProcessor(model_proto=model)
    ids, begins, ends, count = Pieces(model).encode(pa.array(texts()))
    at = 0
    for text, n in zip(texts(), count.tolist(), strict=True):
        wanted = library.encode(text or "", return_type="proto").pieces
        found = zip(ids[at:at + n].tolist(), begins[at:at + n].tolist(), ends[at:at + n].tolist(), strict=True)
        assert list(found) == [(p.id, p.begin, p.end) for p in wanted]
        at += n


def test_documents_there_and_back(spark, docs, rows, no_docs, tmp_path):
    library = SentencePieceProcessor(model_file=default_model())
    found = {r.doc_id: r for r in encoded(docs).collect()}
    back = {r.doc_id: r.text for r in decoded(encoded(docs)).collect()}
    for doc_id, text, *_ in rows:
        text, r = text or "", found[doc_id]
        assert r.ids == library.encode(text, add_eos=True) and back[doc_id] == library.decode(r.ids) == text
        assert r.ends[-1] == r.begins[-1] == len(text.encode()) and b"".join(text.encode()[a:b] for a, b in zip(r.begins, r.ends, strict=True)) == text.encode()
    assert encoded(no_docs).count() == 0 and decoded(encoded(no_docs)).count() == 0

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    digests = {tuple(r) for r in document_pieces(spark, str(tmp_path)).collect()}
    assert digests == {(d, len(r.ids), digest(" ".join(map(str, r.ids))), digest(back[d])) for d, r in found.items()}


def test_long_white_space(spark):
    text = "a" + " " * 1_000_000 + "b"
    (row,) = decoded(encoded(spark.createDataFrame([(1, text)], "doc_id long, text string"))).collect()
    assert row.text == text
