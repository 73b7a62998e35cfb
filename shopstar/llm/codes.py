"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learnt from the distinct parts with their counts. Sorted, these are the leaves of a trie with one level for each
dimension. A depth-first walk keeps the distances from all entries summed up along the path, so parts that begin alike share
what their common dimensions add; at a leaf the least sum names the entry, and the leaf's count weighs its part there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import read_table, saved, small
from shopstar.llm.vectors import matrix, usable, whole

#: Larger components count as this, so that squared distances fit into 64 bits.
LARGEST = 1 << 28


class Walk:
    """A depth-first walk over sorted parts, a run of leaves at a time; parts in another order are right but share less."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.last = None
        self.path = np.zeros((entries.shape[1], len(entries)), np.int64)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the first of equally near ones, and its squared distance."""
        before = np.concatenate([self.last if self.last is not None else parts[:1] - 1, parts[:-1]])
        differs = parts != before
        # The dimension at which a leaf's path leaves that of the leaf before.
        leaves = np.where(differs.any(axis=1), differs.argmax(axis=1), parts.shape[1])
        above, parent = np.zeros((1, len(self.entries)), np.int64), np.zeros(len(parts), np.int64)
        for k in range(parts.shape[1]):
            new = leaves <= k
            # Node 0 is the one that the walk is in already.
            here = above[parent[new]] + (parts[new, k, None] - self.entries[:, k]) ** 2
            above, parent = np.concatenate([self.path[k:k + 1], here]), np.cumsum(new)
            self.path[k] = above[-1]
        self.last = parts[-1:]
        entry = above.argmin(axis=1)
        return entry[parent], above[np.arange(len(above)), entry][parent]


def _weighted_sums(books: np.ndarray):
    """Per position and entry, the summed components of its parts by dimension, and behind them how many there are."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walks = [Walk(b) for b in books]
        sums = np.zeros((len(books), books.shape[1], books.shape[2] + 1), np.int64)
        for batch in batches:
            position, parts, n = batch.column("position").to_numpy(), matrix(batch.column("part")), batch.column("n").to_numpy()
            for p in np.unique(position):
                own = position == p
                entry = walks[p].nearest(parts[own])[0]
                np.add.at(sums[p], entry, np.column_stack([parts[own], np.ones(own.sum(), np.int64)]) * n[own, None])
        position, entry, dimension = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([*(pa.array(x.astype(np.int32)) for x in (position, entry, dimension)), pa.array(sums[position, entry, dimension])], ["position", "entry", "dimension", "total"])
    return add


def _cut(x: np.ndarray, parts: int) -> np.ndarray:
    """Rows cut into equal parts; the last is filled up with zeros, which add nothing to a distance."""
    width = -(-x.shape[1] // parts)
    return np.pad(x, ((0, 0), (0, parts * width - x.shape[1]))).reshape(len(x), parts, width)


def learnt_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks [part, entry, dimension] for the vectors (vec_id, whole), by exact integer arithmetic.

    They start as the vectors of the smallest vec_ids. Each round gives every part to its nearest entry (of equally near ones the
    first), then moves each entry to the mean of its parts, rounded down; entries without parts stay. Fewer vectors than `entries`
    make smaller codebooks.
    """
    first = vectors.orderBy("vec_id", "whole").limit(entries).collect()
    books = _cut(np.array([r.whole for r in first], np.int64), parts).transpose(1, 0, 2).copy()
    width = books.shape[2]
    padded = F.concat("whole", F.array_repeat(F.lit(0).cast("long"), parts * width - len(first[0].whole)))
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.slice(padded, i * width + 1, width))
    counted = saved(vectors.select(F.posexplode(cut).alias("position", "part")).groupBy("position", "part").agg(F.count("*").alias("n")), "parts")
    leaves = saved(counted.repartitionByRange("position", "part").sortWithinPartitions("position", "part"), "sorted-parts")
    for _ in range(rounds):
        sums = np.zeros((*books.shape[:2], width + 1), np.int64)
        # One row for each number in the codebooks.
        for r in leaves.mapInArrow(_weighted_sums(books), "position int, entry int, dimension int, total long").groupBy("position", "entry", "dimension").agg(F.sum("total").alias("total")).collect():
            sums[r.position, r.entry, r.dimension] = r.total
        used = sums[..., -1] > 0
        books[used] = sums[used][:, :-1] // sums[used][:, -1:]
    return books


def coded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """The rows of `vectors` with `code`, the entry of each part as two hexadecimal digits or more, and `error`, the squared distance from those entries.

    `whole` is dropped and columns named code or error are replaced.
    """
    rows = vectors.drop("code", "error")
    kept = [c for c in rows.columns if c != "whole"]
    digits = max(2, len(f"{books.shape[1] - 1:x}"))
    names = np.array([f"{i:0{digits}x}" for i in range(books.shape[1])])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            code, error = np.full(len(batch), ""), np.zeros(len(batch), np.int64)
            for p, part in enumerate(_cut(matrix(batch.column("whole")), len(books)).transpose(1, 0, 2)):
                order = np.lexsort(part.T[::-1])
                entry, distance = np.empty((2, len(batch)), np.int64)
                entry[order], distance[order] = Walk(books[p]).nearest(part[order])
                code, error = np.char.add(code, names[entry]), error + distance
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(code.tolist(), pa.string()), pa.array(error)], [*kept, "code", "error"])

    schema = rows.select(*kept).schema.add("code", "string").add("error", "long")
    return rows.mapInArrow(encode, schema)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code and error of every embedding, in 4096ths, the error summed over its label, and a digest of the codebooks."""
    table = usable(read_table(spark, data_dir, "embeddings"))
    vectors = saved(table.select("vec_id", "label", whole(4096, LARGEST).alias("whole")), "whole-vectors")
    if vectors.isEmpty():
        return vectors.select("vec_id", F.lit("").alias("code"), *(F.lit(0).cast("long").alias(c) for c in ("error", "label_error")), F.lit("").alias("codebooks_sha256"))
    books = learnt_codebooks(vectors)
    codes = saved(coded(vectors, books), "codes")
    by_label = saved(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.alias("c").join(small(by_label, 100).alias("l"), F.col("c.label").eqNullSafe(F.col("l.label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
