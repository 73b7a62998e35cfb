"""SentencePiece ids of whole texts with the bytes that each piece came from, and texts back from ids.

A model's normalisation is compiled into a map of character sequences. At every place of a text the longest sequence that the
map holds is replaced, and each byte of the result remembers where in the text it came from. The model's own segmentation then
cuts the normalised text into pieces, and their ends are carried back over those places.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shopstar.llm.tables import read_table
from shopstar.llm.words import Texts, slices

SPACE = "▁".encode()


def default_model() -> str:
    """A model of 32,000 pieces in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def message_fields(message: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Number, value and whole encoding of every field of a protocol buffer."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        begin = at
        field, kind = divmod(number(), 8)
        if kind == 0:
            value = number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            value = message[at:at + size]
            at += size
        yield field, value, message[begin:at]


class CharacterMap:
    """Replacements of byte sequences, compiled into a double array: the table of a trie's nodes, then all new strings."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.nodes = np.frombuffer(compiled, "<u4", size // 4, 4) if compiled else np.zeros(0, np.uint32)
        self.strings = np.frombuffer(compiled, np.uint8, offset=4 + size) if compiled else np.zeros(0, np.uint8)
        self._string_ends = np.flatnonzero(self.strings == 0)

    def _children(self, node: np.ndarray) -> np.ndarray:
        return (node >> 10) << ((node & 512) >> 6)

    def longest(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each start the length of the longest known sequence before its stop (0 for none), and where its new string begins and ends."""
        length, value = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        if not len(self.nodes):
            return length, value, value
        searching, at, depth = np.arange(len(starts)), np.full(len(starts), self._children(self.nodes[0])), 0
        while len(searching := searching[(inside := starts[searching] + depth < stops[searching])]):
            byte = data[starts[searching] + depth].astype(np.uint32)
            at = at[inside] ^ byte
            node = self.nodes[at]
            known = node & np.uint32(0x800000FF) == byte
            searching, node, at = searching[known], node[known], at[known] ^ self._children(node[known])
            ends = (node >> 8) & 1 == 1
            depth += 1
            length[searching[ends]] = depth
            value[searching[ends]] = self.nodes[at[ends]] & 0x7FFFFFFF
        ends = self._string_ends[np.minimum(np.searchsorted(self._string_ends, value), len(self._string_ends) - 1)] if len(self._string_ends) else value
        return length, value, np.where(length > 0, ends, value)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def _marks(data: np.ndarray) -> np.ndarray:
    """Where the marks that stand for spaces begin."""
    n = max(0, len(data) - len(SPACE) + 1)
    return np.flatnonzero(np.logical_and.reduce([data[k:n + k] == byte for k, byte in enumerate(SPACE)]))


class Pieces:
    """A SentencePiece model with byte fallback, taken apart into normalisation and segmentation."""

    def __init__(self, model: bytes):
        self.whole = SentencePieceProcessor(model_proto=model)
        spec, rest, suffix = {}, [], 0
        for field, value, encoded in message_fields(model):
            if field == 3:
                spec = {f: v for f, v, _ in message_fields(value)}
            else:
                rest.append(encoded)
            if field == 2:
                suffix = next((v for f, v, _ in message_fields(value) if f == 24), 0)
        names = [self.whole.id_to_piece(i) for i in range(self.whole.vocab_size())]
        if suffix or not any(map(self.whole.is_byte, range(len(names)))):
            raise ValueError("the model must mark the beginnings of words and fall back to bytes")
        self.map = CharacterMap(spec.get(2, b""))
        self.prefix, self.trims, self.marks = (bool(spec.get(f, 1)) for f in (3, 4, 5))
        # The same pieces with a normaliser that changes nothing: no map, prefix, trimming or marks.
        self.segmenter = SentencePieceProcessor(model_proto=b"".join(rest) + bytes([26, 6, 24, 0, 32, 0, 40, 0]))
        self.width = np.array([1 if self.whole.is_byte(i) else 0 if self.whole.is_control(i) else len(n.encode()) for i, n in enumerate(names)])
        # If no piece runs on into a next word, words can be segmented apart and each only once.
        self.cuts = self.marks and not any("▁" in n.lstrip("▁") for n in names)

    def normalised(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The normalised bytes of all texts end to end, where each text begins, and the source of each byte.

        The sources have one more entry after each text: where the last piece ends.
        """
        out, source = self._replaced(texts)
        begins = np.searchsorted(source, texts.offsets)
        ends, stops = begins[1:], texts.offsets[1:]
        if self.trims:
            kept, ends = self._trimmed(out, begins)
            stops = np.where(ends < begins[1:], source[np.minimum(ends, len(out) - 1)] if len(out) else 0, stops)
            out, source, begins = out[kept], source[kept], np.append(0, np.cumsum(kept))[begins]
        if self.prefix:
            front = begins[:-1][begins[:-1] < begins[1:]]
            out, source = np.insert(out, front, 32), np.insert(source, front, source[front])
            begins = begins + np.searchsorted(front, begins)
        if self.marks:
            space = out == 32
            wide = np.where(space, np.int8(len(SPACE)), np.int8(1))
            at = np.append(0, np.cumsum(wide))
            out, source, begins = np.repeat(out, wide), np.repeat(source, wide), at[begins]
            for k, byte in enumerate(SPACE):
                out[at[:-1][space] + k] = byte
        return out, begins, np.insert(source, begins[1:], stops)

    def _replaced(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The bytes after all replacements by the character map, and where the character or sequence of each begins."""
        data = texts.data
        first = (data & 0xC0) != 0x80
        if not len(self.map.nodes):
            return data, np.maximum.accumulate(np.where(first, np.arange(len(data), dtype=np.int32), 0))
        starts = np.flatnonzero(first)
        own = np.diff(np.append(starts, len(data)))
        length, new, new_end = self.map.longest(data, starts, texts.offsets[np.searchsorted(texts.offsets, starts, "right")])
        keep, end = np.ones(len(starts), bool), 0
        for i in np.flatnonzero(length > own).tolist():
            if starts[i] >= end:
                end = starts[i] + length[i]
                keep[i + 1:np.searchsorted(starts, end)] = False
        starts, own, length, new, new_end = (x[keep] for x in (starts, own, length, new, new_end))
        size = np.where(length > 0, new_end - new, own)
        return np.concatenate([data, self.map.strings])[spread(np.where(length > 0, new + len(data), starts), size)], np.repeat(starts.astype(np.int32), size)

    def _trimmed(self, out: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which bytes stay when spaces at both ends and behind other spaces go, and where each text then ends.

        Marks that a text holds itself go from its end too.
        """
        space = out == 32
        kept = ~space
        kept[1:] |= ~space[:-1]
        some = begins[:-1][begins[:-1] < begins[1:]]
        kept[some] = ~space[some]
        blank = space
        if self.marks:
            blank[spread(found := _marks(out), np.full(len(found), len(SPACE)))] = True
        solid = np.append(-1, np.flatnonzero(~blank))
        ends = np.maximum(solid[np.searchsorted(solid, begins[1:]) - 1] + 1, begins[:-1])
        kept[spread(ends, begins[1:] - ends)] = False
        return kept, ends

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts end to end, the first and last source byte (exclusive) of each, and how many ids each text has."""
        texts = Texts(column, lower=False)
        data, begins, source = self.normalised(texts)
        cut = np.zeros(len(data), bool)
        if self.cuts:
            marks = _marks(data)
            cut[marks[np.diff(marks, prepend=-len(SPACE)) != len(SPACE)]] = True
        cut[begins[:-1][begins[:-1] < begins[1:]]] = True
        words = np.flatnonzero(cut)
        offsets = np.append(words, len(data))
        distinct = pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        found = self.segmenter.encode(distinct.dictionary.to_pylist(), num_threads=1)
        size = np.array([len(ids) for ids in found], np.int64)
        which = distinct.indices.to_numpy()
        ids = np.fromiter(chain.from_iterable(found), np.int64, size.sum())[spread((np.cumsum(size) - size)[which], size[which])]
        count = np.diff(np.append(0, np.cumsum(size[which]))[np.searchsorted(words, begins)])
        ends = np.cumsum(self.width[ids])
        if len(data) != (ends[-1] if len(ids) else 0):
            raise ValueError("the pieces do not cover the normalised texts")
        of = np.repeat(np.arange(len(count)), count)
        begin = texts.offsets[of]
        return ids, source[ends - self.width[ids] + of] - begin, source[ends + of] - begin, count


_loaded: dict[str, Pieces] = {}


def pieces(model: str) -> Pieces:
    """One model for each file and process."""
    if model not in _loaded:
        with open(model, "rb") as f:
            _loaded[model] = Pieces(f.read())
    return _loaded[model]


def encoded(docs: DataFrame, model: str | None = None) -> DataFrame:
    """The SentencePiece ids of every text: doc_id, ids, begins and ends, one row for each row of `docs`.

    Piece i came from the UTF-8 bytes begins[i] to ends[i] (exclusive) of the text. Of the bytes that stand for a character
    without a piece, the last one holds that character. Every document ends with the model's end id, which holds no bytes; a
    null or empty text is that id alone. Rows may repeat a doc_id, other columns are ignored, and an empty table gives no rows.
    """
    model = model or default_model()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pieces(model)
        for batch in slices(batches):
            ids, begin, end, count = own.encode(batch.column("text"))
            after = np.cumsum(count)
            size = np.asarray(pc.binary_length(batch.column("text")).fill_null(0))
            lists = np.append(0, after + np.arange(1, len(batch) + 1)).astype(np.int32)
            columns = (np.insert(ids, after, own.whole.eos_id()), np.insert(begin, after, size), np.insert(end, after, size))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *(pa.ListArray.from_arrays(lists, x.astype(np.int32)) for x in columns)], ["doc_id", "ids", "begins", "ends"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, begins array<int>, ends array<int>")


def decoded(rows: DataFrame, model: str | None = None) -> DataFrame:
    """Rows (doc_id, ids, text) with the text that the ids of each row stand for; null ids give an empty text."""
    model = model or default_model()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pieces(model).whole
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                texts = [own.decode(ids or []) for ids in some.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return rows.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and a digest of the text they give back."""
    both = decoded(encoded(read_table(spark, data_dir, "documents")))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
