"""Operators on words and bytes against plain Python versions of the same definitions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopstar.llm.decontaminate import benchmark_overlap
from shopstar.llm.minhash import near_duplicates
from shopstar.llm.passages import Suffixes, repeated_passages, without_spans


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def components(rows, size: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(r[1]))
        sets[r[0]] = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] < group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[b] = group[a]
                    changed = True
    return {d: (len(sets[d]), group[d]) for d in sets}


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_match_all_pairs(docs, rows, size):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size).collect()}
    assert found == components(rows, size)


def test_chain_of_near_copies_is_one_group(spark):
    # Each text shares 9 of 10 parts with the next, so that the first and last share little.
    words = [f"c{i}" for i in range(400)]
    chain = [(i, " ".join(words[i * 8:i * 8 + 160])) for i in range(25)]
    found = near_duplicates(spark.createDataFrame(chain, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0} and sum(r.kept for r in found) == 1


def test_benchmark_words_match_a_scan(spark, docs, rows):
    texts = [r[1] for r in rows if r[1]]
    items = [("b1", " ".join(texts[12].split()[3:25])), ("b2", "two words"), ("b10", " ".join(texts[14].split()[:10]).upper()), ("b3", None), ("b4", "..."), ("b5", "absent words only"), ("b6", "a b " * 30)]
    benchmark = spark.createDataFrame([(*i, 0) for i in items], "item_id string, text string, n long")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(item)
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(docs, benchmark).collect()}
    for r in rows:
        w, hit, names = words(r[1]), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names |= windows[tuple(w[i:i + n])]
        assert found[r[0]] == (len(w), len(hit), sorted(names))


@pytest.mark.parametrize("sorted_at_once", [5000, 1])
def test_repeated_bytes_match_a_count_of_all_stretches(docs, rows, sorted_at_once):
    least = 100
    count = Counter(b[i:i + least] for b in ((r[1] or "").encode() for r in rows) for i in range(len(b) - least + 1))
    found = {r.doc_id: bytes(r.kept) for r in without_spans(docs, repeated_passages(docs, least, sorted_at_once)).collect()}
    for r in rows:
        data = (r[1] or "").encode()
        covered = np.zeros(len(data), bool)
        for i in range(len(data) - least + 1):
            if count[data[i:i + least]] > 1:
                covered[i:i + least] = True
        assert found[r[0]] == bytes(np.frombuffer(data, np.uint8)[~covered]), r[0]


def test_suffixes_sort_as_bytes():
    rng = np.random.default_rng(4)
    data = rng.integers(2, size=3000).astype(np.uint8)
    starts = rng.integers(2900, size=700)
    ends = np.minimum(starts + rng.integers(90, size=700), 3000)
    group = rng.integers(9, size=700)
    order = Suffixes(data, starts, ends).sorted(group)
    keys = [(int(group[i]), data[starts[i]:ends[i]].tobytes()) for i in order]
    assert keys == sorted(keys) and sorted(order) == list(range(700))


def test_empty_tables(spark, no_docs):
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert near_duplicates(no_docs).isEmpty() and benchmark_overlap(no_docs, benchmark).isEmpty() and repeated_passages(no_docs).isEmpty()


def test_empty_benchmark_marks_nothing(spark, docs):
    found = benchmark_overlap(docs, spark.createDataFrame([], "item_id string, text string")).collect()
    assert len(found) == docs.count() and not any(r.n_hit for r in found)
