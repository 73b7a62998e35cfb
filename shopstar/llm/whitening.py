"""Whitening of vectors: projections on the principal components, each scaled to variance 1.

Spark adds up the covariance. Its eigenvectors are first found in single precision and then corrected by matrix products in
extended precision, each round squaring the error (Ogita and Aishima's refinement). Where eigenvalues lie too close together to
tell their vectors apart, the small matrix that the covariance is on those vectors alone is solved by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import read_table, saved
from shopstar.llm.vectors import matrix, usable, whole

#: An eigenvalue below this share of the largest is rounding, not variance.
NO_VARIANCE = 1e-13


def _products(centre: np.ndarray):
    """Sums of all products of two columns, and of each column alone, after `centre` is taken off."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(centre)
        both = np.zeros((size + 1, size + 1))
        for batch in batches:
            x = np.column_stack([(matrix(batch.column(0)) - centre).astype(np.float64), np.ones(len(batch))])
            both += x.T @ x
        i, j = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(both[i, j])], ["i", "j", "total"])
    return add


def covariance(vectors: DataFrame, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Covariance (divisor: the number of rows) of the only column of `vectors`, and its mean less `centre`, in extended precision.

    `centre` should lie near the mean: it is taken off before anything is multiplied. Sums of whole numbers are exact below 2**53.
    """
    size = len(centre)
    total = np.zeros((size + 1, size + 1), np.longdouble)
    for r in vectors.mapInArrow(_products(centre), "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        total[r.i, r.j] = total[r.j, r.i] = r.total
    mean = total[-1, :-1] / total[-1, -1]
    return total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean), mean


def eigenvectors(a: np.ndarray, most_rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors as columns, in extended precision."""
    a = np.asarray(a, np.longdouble)
    size = np.sqrt((a * a).sum()) or np.longdouble(1)
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    before = np.inf
    for _ in range(most_rounds):
        off, s = np.eye(len(a)) - x.T @ x, x.T @ a @ x
        value = np.diag(s) / (1 - np.diag(off))
        blur = 2 * (np.sqrt(((s - np.diag(value)) ** 2).sum()) + np.sqrt((off * off).sum()))
        gap = value - value[:, None]
        close = np.abs(gap) <= blur
        step = np.where(close, off / 2, (s + value * off) / np.where(close, 1, gap))
        x = x + x @ step
        # Neighbours in size that are too close form clusters, which are solved alone.
        order = np.argsort(-value)
        for cluster in np.split(order, np.flatnonzero(-np.diff(value[order]) > blur) + 1):
            if len(cluster) > 1:
                own = x[:, cluster]
                # The common size is taken off first, so that what sets the eigenvalues apart is not lost in rounding.
                small = own.T @ (a @ own - value[cluster].mean() * own)
                x[:, cluster] = own @ np.linalg.eigh((small / (np.abs(small).max() or 1)).astype(np.float64))[1]
        change = np.abs(step).max()
        if change < 1e-17 or (change < 1e-9 and change > before / 2):
            break
        before = change
    x = x + x @ (np.eye(len(a)) - x.T @ x) / 2
    value = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-value)
    return value[order] * size, x[:, order]


def _projected(centre: np.ndarray, n: int, rest: np.ndarray, mean: np.ndarray, axes: np.ndarray):
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = matrix(batch.column("whole")) - centre
            # Sums of 64-bit numbers are right modulo 2**64, so exact wherever the result fits.
            apart = off * np.int64(n) - rest
            deviation, about = (apart * apart).sum(axis=1), ((off - mean) ** 2).sum(axis=1) * float(n) ** 2
            new = (off - mean) @ axes
            lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * axes.shape[1], new.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").cast(pa.int64()), pa.array(deviation, mask=about >= 2.0**63), lists], ["vec_id", "deviation", "whitened"])
    return project


def whitened(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Every vector on the principal components of all: vec_id, component (from 1), n, deviation, whitened, explained, identity_error.

    `vectors` has vec_id and `whole`, lists of whole numbers of one length and below 2**50 in size; see `vectors.usable` and
    `vectors.whole`. Rows may repeat. n is the number of rows; deviation the sum of squares of n times a vector less the sum of all,
    null from 2**63 on; explained the component's share of all variance; and identity_error the largest difference between the
    covariance of all whitened vectors, measured on them, and the identity. `whitened` is null for components without variance,
    as with fewer rows than dimensions, and other measures without any are null too. An empty table gives no rows.

    The driver and each task hold a few numbers for each pair of dimensions.
    """
    rows = vectors.select("vec_id", "whole")
    sums = rows.select(F.posexplode(F.col("whole"))).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"), F.count("*").alias("n")).orderBy("pos").collect()
    if not sums:
        return rows.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    n = sums[0].n
    total = [int(r.total) for r in sums]
    centre = np.array([(2 * s + n) // (2 * n) for s in total], np.int64)
    # What n times the centre leaves of the sum is at most n / 2.
    rest = np.array([s - n * int(c) for s, c in zip(total, centre, strict=True)], np.int64)
    v, mean = covariance(rows.select("whole"), centre)
    value, axes = eigenvectors(v)
    most = min(components, len(value))
    live = int((value[:most] > NO_VARIANCE * value[0]).sum()) if value[0] > 0 else 0
    scaled = (axes[:, :live] / np.sqrt(value[:live])).astype(np.float64)
    new = saved(rows.mapInArrow(_projected(centre, n, rest, mean.astype(np.float64), scaled), "vec_id long, deviation long, whitened array<double>"), "whitened")
    error = float(np.abs(covariance(new.select("whitened"), np.zeros(live))[0] - np.eye(live)).max()) if live else None
    explained = [float(e) for e in value[:most] / np.trace(v)] if live else [None] * most
    component = F.explode(F.sequence(F.lit(1), F.lit(most))).alias("component")
    return (new.select("vec_id", component, F.lit(n).cast("long").alias("n"), "deviation", "whitened")
            .withColumn("whitened", F.get("whitened", F.col("component") - 1))
            .withColumn("explained", F.element_at(F.array(*(F.lit(e).cast("double") for e in explained)), F.col("component")))
            .withColumn("identity_error", F.lit(error).cast("double")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, in 64ths, on up to 32 whitened components."""
    return whitened(usable(read_table(spark, data_dir, "embeddings")).select("vec_id", whole(64, 1 << 40, 1_000_000).alias("whole")))
