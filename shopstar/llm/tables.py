"""Intermediate tables on shared storage, size-checked joins, running totals over any number of rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.session import checkpoint_root

BROADCAST_BYTES = 32 << 20
ROWS_PER_RANGE = 50_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_intermediate: ContextVar[list[str] | None] = ContextVar("intermediate", default=None)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one table of this run in the shared checkpoint folder; nothing exists there yet."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Writes inside leave no shuffle files behind; otherwise those stay until the driver happens to collect its garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def saved(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a result once to shared storage and read it from there.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    if (made := _intermediate.get()) is not None:
        made.append(path)
    with shuffles_removed(spark):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, make: Callable[[], DataFrame], name: str, **options: str) -> DataFrame:
    """The saved result of `make`; the tables that `make` has saved on the way are removed."""
    token = _intermediate.set([])
    try:
        result = make()
        made = _intermediate.get()
    finally:
        _intermediate.reset(token)
    result = saved(result, name, **options)
    for path in made:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Hint a broadcast of a saved table if its counted rows fit; a larger one is left to a shuffled join."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def running_total(df: DataFrame, groups: list[str], order: str, tie: str, amount: str, out: str) -> DataFrame:
    """Sum of `amount` over the rows before each row of its group, in the order of (`order`, `tie`).

    `order` is a long spread evenly over all 64-bit values, such as a hash. Fixed ranges of it are summed
    first, so that no task sorts a whole group however large that is. `df` must be a saved table.
    """
    bits = max(1, (max(1, df.count() // ROWS_PER_RANGE)).bit_length())
    ranged = df.withColumn("_range", F.shiftright(F.col(order), 64 - bits))
    keys = [*groups, "_range"]
    before = Window.partitionBy(*(groups or [F.lit(0)])).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(*keys).agg(F.sum(amount).alias("_sum"))
               .select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy(*keys).orderBy(order, tie).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    return (summed.alias("l").join(small(saved(offsets, "offsets"), 200).alias("r"), same)
            .select(*(F.col(f"l.{c}") for c in df.columns), (F.col("_offset") + F.col("_within")).alias(out)))


def text_bytes(column: str | Column) -> Column:
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long")
