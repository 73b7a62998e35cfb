"""Nearest neighbours of many vectors by cross-polytope hashing.

Each table turns the unit vectors by three rounds of random signs and a Hadamard transform and assigns each to the signed
axis it lies closest to. A query looks into the buckets of its closest few axes in every table, and all vectors found there
are ranked by their exact distance. A bucket's vectors meet its queries in blocks, so no pair leaves a task but the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm.tables import read_table, saved

BLOCK = 8192
QUERIES_AT_ONCE = 512


def _turned(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A fast pseudo-random rotation of the rows, filled up with zeros to a power of two."""
    size = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
            half *= 2
        x = x / np.sqrt(size)
    return x


def _buckets(tables: int, probes: int | None, used: int | None = None):
    """Buckets of each vector in the first `used` tables: those of its closest `probes` axes, or of all."""
    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, ids = batch.column("vector"), batch.column("id").to_numpy()
            length = np.asarray(vectors.value_lengths())
            for size in np.unique(length):
                rows = np.flatnonzero(length == size)
                x = np.array(vectors.take(pa.array(rows)).flatten(), np.float64).reshape(-1, size)
                unit = x / np.abs(x).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                data = [v.tobytes() for v in x]
                for t in range(used or tables):
                    y = _turned(unit, np.random.default_rng([t, 11]))
                    axes = np.argsort(-np.concatenate([y, -y], axis=1), axis=1, kind="stable")[:, :probes]
                    for p in range(axes.shape[1]):
                        bucket = (int(size) * tables + t) * (1 << 20) + axes[:, p]
                        yield pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int64)), pa.array(ids[rows]), pa.array(data, pa.binary())], ["bucket", "id", "vector"])
    return hash_rows


def _nearest(keep: int):
    """Rows sorted by bucket and block, queries first, to the `keep` nearest vectors (or more, at equal distances) of each query in each block."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, parts, queries = None, [], [], None
        for batch in batches:
            where = np.column_stack([batch.column("bucket").to_numpy(), batch.column("block").to_numpy(), batch.column("role").to_numpy()])
            cuts = np.flatnonzero((where[1:] != where[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(where)], strict=True):
                key = tuple(where[a, :2])
                if key != now:
                    now, ids, parts, queries = key, [], [], None
                own = batch.column("id").to_numpy()[a:b]
                x = np.frombuffer(b"".join(batch.column("vector").slice(a, b - a).to_pylist()), np.float64).reshape(b - a, -1)
                if where[a, 2] == 0:
                    ids.append(own)
                    parts.append(x)
                    continue
                if not parts:
                    continue
                if queries is None:
                    queries, of = np.concatenate(parts), np.concatenate(ids)
                for at in range(0, len(queries), QUERIES_AT_ONCE):
                    q = queries[at:at + QUERIES_AT_ONCE]
                    near = (x * x).sum(axis=1) - 2 * (q @ x.T)
                    # Rounding may blur the order of almost equal distances: take those in too, and measure exactly.
                    limit = np.partition(near, min(keep, b - a) - 1, axis=1)[:, min(keep, b - a) - 1]
                    i, j = np.nonzero(near <= (limit + 1e-9 * (np.abs(limit) + (q * q).sum(axis=1)))[:, None])
                    score = np.sqrt(((q[i] - x[j]) ** 2).sum(axis=1))
                    yield pa.RecordBatch.from_arrays([pa.array(of[at + i]), pa.array(own[j]), pa.array(score)], ["query_id", "node", "score"])
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 16, probes: int = 8) -> DataFrame:
    """The k nearest vectors found for each query by Euclidean distance: query_id, rank (from 1), vec_id, score.

    `vectors` and `queries` have vec_id and embedding; a query's own vec_id is left out of its result. Ties go to the smaller
    vec_id. Vectors that are null, empty, zero, or hold null or non-finite components take no part, and only vectors of one
    length are compared. Equal vectors are searched as one, of which each query needs k + 1 ids at most. Sixteen tables with eight probes
    find over 95 % of the neighbours of 64-dimensional random directions, the hardest data, by looking at two thirds of it; clustered data
    does with fewer. A query for which they hold fewer than k vectors is compared with all.
    """
    def usable(df: DataFrame) -> DataFrame:
        wide = F.transform("embedding", lambda x: x.cast("double"))
        df = df.where("embedding is not null and vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), wide.alias("vector"))
        fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(fine & F.exists("vector", lambda x: x != 0))

    own = Window.partitionBy("vector").orderBy("vec_id")
    members = usable(vectors).withColumn("n", F.row_number().over(own)).where(F.col("n") <= k + 1)
    nodes = saved(members.groupBy("vector").agg(F.min("vec_id").alias("id"), F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    schema = "bucket long, id long, vector binary"
    placed = saved(nodes.select("id", "vector").mapInArrow(_buckets(tables, 1), schema), "buckets")
    # One row for each bucket: at most twice the padded dimension for each table.
    blocks = F.broadcast(placed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))
    stored = placed.join(blocks, "bucket").select("bucket", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), F.lit(1).alias("role"), "id", "vector")
    asking = usable(queries).select(F.col("vec_id").alias("id"), "vector")
    by_node = Window.partitionBy("query_id").orderBy("score", "node")

    def shortlist(some: DataFrame, probes: int | None, used: int | None = None) -> DataFrame:
        asked = (some.mapInArrow(_buckets(tables, probes, used), schema).join(blocks, "bucket")
                 .select("bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(0).alias("role"), "id", "vector"))
        found = (stored.union(asked).repartition("bucket", "block").sortWithinPartitions("bucket", "block", "role")
                 .mapInArrow(_nearest(k + 1), "query_id long, node long, score double").groupBy("query_id", "node").agg(F.min("score").alias("score")))
        return saved(found.withColumn("n", F.rank().over(by_node)).where(F.col("n") <= k + 1), "shortlist")

    short = shortlist(asking, probes)
    enough = short.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") > k)
    lacking = saved(asking.join(enough, "id", "left_anti"), "lacking")
    if not lacking.isEmpty():
        # All buckets of one table hold every vector once.
        short = short.join(enough.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(shortlist(lacking, None, 1))
    by_vector = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (short.join(nodes.select(F.col("id").alias("node"), F.explode("ids").alias("vec_id")), "node").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(by_vector)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
