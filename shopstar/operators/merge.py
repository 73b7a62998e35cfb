"""Generic load operators over keyed tables: upsert, insert-if-absent and surrogate ids.

They are plain DataFrame transformations, so they work on any table and
partition with the data: no operator collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, key: list[str], update_cols: list[str]) -> DataFrame:
    """Insert source rows with new keys; for existing keys overwrite only ``update_cols``.

    Updated columns take the source value even when it is NULL. Other columns of
    an existing row are kept. Source keys must be unique (callers validate that).
    The result has the target's columns in the target's order.
    """
    t = target.withColumn("_in_target", F.lit(True))
    s = source.select(*key, *[F.col(c).alias(f"_src_{c}") for c in source.columns if c not in key]) \
              .withColumn("_in_source", F.lit(True))
    j = t.join(s, key, "full_outer")
    cols = []
    for c in target.columns:
        if c in key:
            cols.append(F.col(c))
        elif c in update_cols or f"_src_{c}" in j.columns:
            src = F.col(f"_src_{c}") if f"_src_{c}" in j.columns else F.lit(None)
            if c in update_cols:
                cols.append(F.when(F.col("_in_source"), src).otherwise(F.col(c)).alias(c))
            else:
                cols.append(F.when(F.col("_in_target"), F.col(c)).otherwise(src).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def insert_if_absent(target: DataFrame, source: DataFrame, key: list[str], order_by: list[str]) -> DataFrame:
    """Add one row per key that the target lacks; existing rows never change.

    Among several source rows with one new key, the smallest by ``order_by`` (then by
    the remaining columns) wins, so the result is deterministic. Uses one grouped
    min over a struct, which aggregates partially before the shuffle.
    """
    rest = [c for c in source.columns if c not in key and c not in order_by]
    firsts = source.groupBy(*key).agg(F.min(F.struct(*order_by, *rest)).alias("_first"))
    firsts = firsts.select(*key, *[F.col(f"_first.{c}").alias(c) for c in order_by + rest])
    new = firsts.join(target.select(*key), key, "left_anti")
    return target.unionByName(new.select(*target.columns))


def assign_ids(df: DataFrame, id_col: str, start: int, bucket: str, order: list[str]) -> DataFrame:
    """Number rows start+1, start+2, ... ordered by (bucket, *order), without a global sort.

    Rows are ranked inside their bucket; each bucket is offset by the sizes of the
    buckets before it. Only the per-bucket counts (one row per bucket) are ordered
    in a single task, so the number of buckets, not of rows, bounds that step.
    """
    counts = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy(bucket).orderBy(*order))
    return (df.join(offsets, bucket)
            .withColumn(id_col, F.lit(start) + F.col("_offset") + rank)
            .drop("_offset"))
