"""Near-duplicate documents by circulant MinHash.

Two permutations make a whole signature: the first scatters the shingles over a ring of slots, the second
ranks the slots, and coordinate k is the least rank among the document's slots after turning the ring by k.
Coordinates are cut into bands; documents that share a band are candidates, and every link is confirmed on
the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.components import connected_components
from shopstar.llm.tables import read_table, saved, small
from shopstar.llm.words import NOT_SPACE, Texts, mix, sequences, slices

#: 32 bands of 4 coordinates miss a pair of similarity 0.8 with probability (1 - 0.8**4)**32 < 1e-7.
BANDS, BAND_ROWS = 32, 4
SLOTS = 1 << 20
#: Pairs whose 128 one-bit coordinates agree in fewer than this many places are not compared: at similarity 0.8, 115 agree on average, and fewer than 96 with probability below 1e-6.
LEAST_AGREEING = 96
#: Each shingle flips one of 64 * PARITY_WORDS bits. Two sets differ in at least as many shingles as their bits do, so that comparing these never misses a link.
PARITY_WORDS = 8


def shingle_sets(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    """For each text its distinct shingles as sorted hashes; a text of fewer words is one shingle, one of none has none."""
    texts = Texts(batch.column("text"))
    starts, ends, first = texts.words(NOT_SPACE)
    words = texts.hashes(starts, ends)
    shingles = sequences(words, size)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= size:
            sets.append(np.unique(shingles[a:b - size + 1]))
        else:
            sets.append(sequences(words[a:b], b - a)[:1] if b > a else np.zeros(0, np.uint64))
    return sets


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coordinates = BANDS * BAND_ROWS
        ranks = np.random.default_rng(7).permutation(SLOTS).astype(np.uint32)
        turned = np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:coordinates]]), coordinates)
        for batch in slices(batches):
            sets = shingle_sets(batch, size)
            low = np.full((len(sets), coordinates), SLOTS, np.uint32)
            marks = np.zeros((len(sets), 2), np.uint64)
            parity = np.zeros((len(sets), 64 * PARITY_WORDS), np.uint8)
            for i, s in enumerate(sets):
                slots = (mix(s) >> np.uint64(44)).astype(np.int64)
                for at in range(0, len(slots), 4096):
                    np.minimum(low[i], turned[slots[at:at + 4096]].min(axis=0), out=low[i])
                parity[i] = np.bincount((mix(s + np.uint64(3)) % np.uint64(parity.shape[1])).astype(np.int64), minlength=parity.shape[1]) & 1
                marks[i] = s.sum(dtype=np.uint64), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
            one_bit = (mix(low.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)
            sketch = np.packbits(np.concatenate([one_bit, parity], axis=1), axis=1).view(np.int64)
            bands = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_ROWS):
                bands = mix(bands * np.uint64(31) + low[:, k::BAND_ROWS] + np.uint64(k + 1))
            lists = [pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * x.shape[1], x.ravel()) for x in (sketch, bands.view(np.int64))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 *(pa.array(x) for x in marks.view(np.int64).T.copy()), *lists],
                ["doc_id", "n_shingles", "mark1", "mark2", "sketch", "bands"])
    return sign


def _sets(size: int):
    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch, size)
            ends = np.cumsum([0, *(len(s) for s in sets)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), lists], ["node", "shingles"])
    return give


def _similar(percent: int):
    """Two documents may reach the similarity by their set sizes and sketches (columns n and sketch of l and r)."""
    differ = [F.bit_count(F.col("l.sketch")[i].bitwiseXOR(F.col("r.sketch")[i])) for i in range(2 + PARITY_WORDS)]
    n = F.col("l.n") + F.col("r.n")
    return ((100 * F.least("l.n", "r.n") >= percent * F.greatest("l.n", "r.n")) & (sum(differ[2:]) * (100 + percent) <= n * (100 - percent))
            & (differ[0] + differ[1] <= BANDS * BAND_ROWS - LEAST_AGREEING))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` / 100 (80 or more) over their word shingles.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept (doc_id = component_id),
    one row per document. Words are runs without white space, with A-Z lower-cased. A null, empty or blank text has no
    shingles and no links; a shorter text is one shingle. Other columns of `docs` are ignored. An empty table gives no rows.

    Documents with equal sets are one node. In each bucket all nodes are first compared with one of them, drawn anew for
    every bucket, so that a group of many near copies grows together from a few comparisons each; only nodes that stay
    outside the bucket's main group are then compared with all others in it, so that no link between groups is missed.
    """
    texts = docs.select("doc_id", "text")
    signed = saved(texts.mapInArrow(_signatures(shingle_words), "doc_id long, n_shingles long, mark1 long, mark2 long, sketch array<long>, bands array<long>"), "signatures")
    same = ["n_shingles", "mark1", "mark2"]
    classes = saved(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node")), "classes")
    nodes = signed.withColumnRenamed("doc_id", "node").join(classes.select("node"), "node", "left_semi")
    banded = nodes.select(F.explode("bands").alias("band"), "node")
    shared = banded.groupBy("band").agg(F.min_by("node", F.xxhash64("node", "band")).alias("other"), F.count("*").alias("members")).where("members > 1")
    buckets = saved(banded.join(shared.drop("members"), "band"), "buckets")
    sketches = saved(nodes.join(buckets.select("node").distinct(), "node", "left_semi").select("node", F.col("n_shingles").alias("n"), "sketch"), "sketches")

    first = buckets.where("node != other").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    first = (first.join(sketches.alias("l"), F.col("a") == F.col("l.node")).join(sketches.alias("r"), (F.col("b") == F.col("r.node")) & _similar(percent)).select("a", "b"))
    tried = saved(first, "pairs")
    links = saved(_confirmed(texts, tried, shingle_words, percent), "links")
    groups = connected_components(links)

    placed = (buckets.drop("other").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    placed = saved(placed, "placed")
    sizes = placed.groupBy("band", "component").count()
    main = sizes.groupBy("band").agg(F.max(F.struct("count", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1").select("band", F.col("main.component").alias("main"))
    open_buckets = saved(placed.join(main, "band").join(sketches, "node"), "open")
    outside = open_buckets.where("component != main")
    rest = (outside.alias("l").join(open_buckets.alias("r"), (F.col("l.band") == F.col("r.band")) & (F.col("l.component") != F.col("r.component")) & _similar(percent))
            .select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")).distinct())
    rest = saved(rest.join(tried, ["a", "b"], "left_anti"), "pairs")
    more = saved(_confirmed(texts, rest, shingle_words, percent), "links")
    groups = saved(connected_components(links.union(more)), "components")

    named = classes.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    return (signed.select("doc_id", *same).join(named, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept")))


def _confirmed(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    sets = saved(texts.join(small(wanted, 16), "doc_id", "left_semi").mapInArrow(_sets(size), "node long, shingles array<long>"), "sets")
    both = (pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
            .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a"))
    common = F.size(F.array_intersect("left", "right"))
    return both.where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents over four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)
