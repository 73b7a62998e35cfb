"""Benchmark passages in documents, by a prefix-filtered set join.

Every window of a benchmark item is a set of short shingles that a document must hold entirely, so the
window's rarest shingle is prefix enough: only documents holding it can hold the window. The shingle's place
in the window then fixes where the window would lie in the document, and the words there are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import read_table, saved, small
from shopstar.llm.words import LETTERS_DIGITS, Texts, sequences, slices

SHINGLE = 3
#: Bits of the largest shingle filter sent to the executors: 16 MB, whatever the benchmark's size.
MOST_FILTER_BITS = 27


def _windows(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column("text"))
            starts, ends, first = texts.words(LETTERS_DIGITS)
            words = texts.hashes(starts, ends)
            shingles = {n: sequences(words, n).view(np.int64) for n in range(1, SHINGLE + 1)}
            rows = []
            for item, a, b in zip(batch.column("item_id").to_pylist(), first[:-1], first[1:], strict=True):
                n = min(size, b - a)
                if n and item is not None:
                    k = min(SHINGLE, n)
                    rows += [(item, words[s:s + n].tobytes(), k, shingles[k][s:s + n - k + 1].tolist()) for s in range(a, b - n + 1)]
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.binary(), pa.int32(), pa.list_(pa.int64())), strict=True)], ["item_id", "window", "k", "shingles"])
    return cut


class ShingleFilter:
    """A bit for each value of a shingle's leading bits: never misses a shingle of the table it was made from."""

    def __init__(self, shingles: DataFrame):
        rows = shingles.select("k", "shingle").distinct()
        self.sizes = sorted(r.k for r in rows.select("k").distinct().collect())
        self.bits = min(MOST_FILTER_BITS, max(16, (128 * rows.count()).bit_length()))
        blocks = (rows.select(F.shiftrightunsigned("shingle", 64 - self.bits).alias("slot"))
                  .select(F.shiftright("slot", 5).alias("block"), F.expr("shiftleft(1L, int(slot & 31))").alias("bit"))
                  .groupBy("block").agg(F.bit_or("bit").alias("bits")).toPandas())
        words = np.zeros(1 << (self.bits - 5), np.uint32)
        words[blocks["block"].to_numpy(np.int64)] = blocks["bits"].to_numpy(np.int64).astype(np.uint32)
        self.words = words

    def hits(self, texts: Texts) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Word hashes, (positions, shingles) that pass for each shingle size, and the words before each text."""
        starts, ends, first = texts.words(LETTERS_DIGITS)
        words, found = texts.hashes(starts, ends), []
        last = np.repeat(first[1:], np.diff(first))
        for k in self.sizes:
            shingles = sequences(words, k)
            slot = shingles >> np.uint64(64 - self.bits)
            at = np.flatnonzero((self.words[slot >> np.uint64(5)] >> (slot & np.uint64(31)).astype(np.uint32)) & np.uint32(1))
            at = at[at + k <= last[at]]
            found.append((at, shingles[at].view(np.int64)))
        return words, found, first


def _counts(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, found, _ = shared.value.hits(Texts(batch.column("text")))
            values, n = np.unique(np.concatenate([s for _, s in found] or [np.zeros(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n, pa.int64())], ["shingle", "n"])
    return count


def _candidates(shared, size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("skipped", pa.int32()), ("near", pa.binary())])
        for batch in slices(batches):
            words, found, first = shared.value.hits(Texts(batch.column("text")))
            of = [[] for _ in range(len(batch))]
            for at, shingles in found:
                for p, s, d in zip(at.tolist(), shingles.tolist(), (np.searchsorted(first, at, "right") - 1).tolist(), strict=True):
                    a = max(int(first[d]), p - size + 1)
                    of[d].append({"shingle": s, "at": p - int(first[d]), "skipped": p - a, "near": words[a:min(int(first[d + 1]), p + size)].tobytes()})
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(first), pa.int64()), pa.array(of, pa.list_(kind))], ["doc_id", "n_words", "candidates"])
    return find


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """For each document the words that lie in a passage of `window_words` consecutive words of a benchmark item.

    `docs` has doc_id and text, `benchmark` item_id and text; other columns are ignored. Words are runs of letters, digits
    and non-ASCII characters, with A-Z lower-cased. An item of fewer words counts as one passage, one of none as nothing.
    Returns doc_id, n_words, spans (sorted start and end in words, may overlap), n_hit (words inside any span) and items
    (sorted ids, as strings). Null and empty texts have no words; empty tables give no rows or no hits.
    """
    spark = docs.sparkSession
    items = saved(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
                  .mapInArrow(_windows(window_words), "item_id string, window binary, k int, shingles array<long>"), "windows")
    windows = items.dropDuplicates(["window"]).select("window", "k", F.posexplode("shingles").alias("offset", "shingle"))
    texts = docs.select("doc_id", "text")

    every = spark.sparkContext.broadcast(ShingleFilter(windows))
    seen = texts.select("text").mapInArrow(_counts(every), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    # A shingle that no document holds rules its windows out.
    rarest = windows.join(seen, "shingle", "left").groupBy("window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset", "k")).alias("r"))
    prefixes = saved(rarest.where("r.n > 0").select("window", "r.shingle", "r.offset", "r.k"), "prefixes")

    chosen = spark.sparkContext.broadcast(ShingleFilter(prefixes))
    found = saved(texts.mapInArrow(_candidates(chosen, window_words), "doc_id long, n_words long, candidates array<struct<shingle: long, at: int, skipped: int, near: binary>>"), "candidates")
    there = F.expr("substring(near, (skipped - offset) * 8 + 1, length(window))")
    spans = (found.select("doc_id", F.explode("candidates").alias("c")).select("doc_id", "c.*").join(small(prefixes, 150), "shingle")
             .where((F.col("skipped") >= F.col("offset")) & (there == F.col("window")))
             .select("doc_id", "window", (F.col("at") - F.col("offset")).alias("start"), (F.col("at") - F.col("offset") + F.length("window") / 8).cast("int").alias("end")))
    spans = saved(spans, "spans")
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
                          lambda a, s: F.struct((a.n + F.greatest(F.lit(0), s.end - F.greatest(s.start, a.upto))).alias("n"), F.greatest(a.upto, s.end).alias("upto")), lambda a: a.n.cast("long"))
    hit = spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    named = spans.select("doc_id", "window").distinct().join(items.select("window", "item_id").distinct(), "window").groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    return (found.select("doc_id", "n_words").join(hit.join(named, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", "spans", F.coalesce(covered, F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words and which items of the benchmark it repeats in passages of ten words."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
