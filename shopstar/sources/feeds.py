"""Delivered feeds: reading them, landing CSV files and staging.

A delivery is one drop of the three feeds; its rows share ``batch_id`` and
``loaded_at``. Feeds are kept as text exactly as delivered until the load types them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.schemas import (
    FEED_COLUMNS,
    FEED_TABLES,
    FEEDS,
    STAGING_TABLES,
    feed_csv_schema,
    staging_columns,
    staging_schema,
)


@dataclass(frozen=True)
class Feeds:
    """The three feeds in staging form: text columns plus batch_id and loaded_at."""

    sales: DataFrame
    churn: DataFrame
    ab_test: DataFrame

    def get(self, feed: str) -> DataFrame:
        return getattr(self, feed)

    def items(self):
        return [(f, self.get(f)) for f in FEEDS]

    def map(self, fn) -> "Feeds":
        return Feeds(**{f: fn(f, df) for f, df in self.items()})

    def only_batches(self, batches: DataFrame, how: str = "left_semi") -> "Feeds":
        """Keep (or with how='left_anti', drop) the rows of the listed batch_ids.

        The list has one small row per delivery, so it goes to the rows: none of them is moved.
        """
        keys = F.broadcast(batches.select("batch_id"))
        return self.map(lambda f, df: df.join(keys, "batch_id", how))

    def where(self, cond: Column) -> "Feeds":
        return self.map(lambda f, df: df.where(cond))


def _to_staging(feed: str, df: DataFrame) -> DataFrame:
    """Project a delivered feed onto its staging schema (text fields, group -> ab_group)."""
    cols = [F.col(f"`{src}`").cast(T.StringType()).alias(dst)
            for src, dst in zip(FEED_COLUMNS[feed], staging_columns(feed))]
    cols.append(F.col("batch_id").cast(T.LongType()).alias("batch_id"))
    cols.append(F.col("loaded_at").cast(T.TimestampNTZType()).alias("loaded_at"))
    return df.select(*cols)


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the three delivered feeds (Parquet tables sales_raw, churn_raw, ab_test_raw) under data_dir."""
    base = data_dir.rstrip("/")
    out = {}
    for feed in FEEDS:
        out[feed] = _to_staging(feed, spark.read.parquet(f"{base}/{FEED_TABLES[feed]}.parquet"))
    return Feeds(**out)


def feeds_from_frames(sales: DataFrame, churn: DataFrame, ab_test: DataFrame) -> Feeds:
    """Wrap DataFrames laid out like the delivered feeds (with a "group" column in the A/B feed)."""
    return Feeds(sales=_to_staging("sales", sales), churn=_to_staging("churn", churn),
                 ab_test=_to_staging("ab_test", ab_test))


def read_feed_csv(spark: SparkSession, path: str, feed: str, batch_id: int, loaded_at: str,
                  by_name: bool = False) -> DataFrame:
    """Land one delivered CSV file as a staging DataFrame.

    By default columns are taken by position and the header line is skipped, as a
    bulk COPY does. With ``by_name`` the header decides which column is which and
    missing columns become ''. Malformed lines fail the read.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("mode", "FAILFAST")
    if by_name:
        raw = reader.option("inferSchema", False).csv(path)
        present = set(raw.columns)
        raw = raw.select(*[(F.coalesce(F.col(f"`{c}`"), F.lit("")) if c in present else F.lit(""))
                           .cast(T.StringType()).alias(c) for c in FEED_COLUMNS[feed]])
    else:
        raw = reader.schema(feed_csv_schema(feed)).option("enforceSchema", True).csv(path)
    raw = raw.withColumn("batch_id", F.lit(batch_id).cast(T.LongType())) \
             .withColumn("loaded_at", F.lit(loaded_at).cast(T.TimestampNTZType()))
    return _to_staging(feed, raw)


def read_delivery_csv(spark: SparkSession, folder: str, batch_id: int, loaded_at: str, by_name: bool = False) -> Feeds:
    """One delivery of CSV files: sales_raw.csv, churn_raw.csv and ab_test_raw.csv in a folder. A missing file fails the read."""
    return Feeds(**{feed: read_feed_csv(spark, f"{folder.rstrip('/')}/{FEED_TABLES[feed]}.csv", feed, batch_id, loaded_at, by_name)
                    for feed in FEEDS})


def _csv_field(c: str) -> Column:
    """A field as CSV text: quoted, with inner quotes doubled, if it holds a comma, quote or line break; NULL is empty."""
    quoted = F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(F.col(c).rlike(r'[,"\r\n]'), quoted).otherwise(F.col(c)), F.lit(""))


def write_delivery_files(feeds: Feeds, folder: str) -> DataFrame:
    """Write every delivery as three CSV files, ``<folder>/batch_id=<id>/sales_raw.csv`` and so on; ``folder`` must not exist.

    Files are UTF-8 with a header line; a feed without rows is its header alone. Each file is written by one
    task, all files in parallel. Returns (batch_id, loaded_at) of the deliveries, which CSV files do not carry.
    """
    spark = feeds.sales.sparkSession
    stamps = [df.select("batch_id", "loaded_at") for _, df in feeds.items()]
    deliveries = stamps[0].unionAll(stamps[1]).unionAll(stamps[2]).groupBy("batch_id").agg(F.min("loaded_at").alias("loaded_at"))
    deliveries.write.parquet(f"{folder}/_deliveries")
    deliveries = spark.read.parquet(f"{folder}/_deliveries")
    lines = None
    for feed, df in feeds.items():
        header = deliveries.select("batch_id", F.lit(0).alias("place"), F.lit(",".join(FEED_COLUMNS[feed])).alias("line"))
        rows = df.select("batch_id", F.lit(1).alias("place"), F.concat_ws(",", *(_csv_field(c) for c in staging_columns(feed))).alias("line"))
        own = header.unionAll(rows).withColumn("file", F.lit(f"{FEED_TABLES[feed]}.csv"))
        lines = own if lines is None else lines.unionAll(own)
    (lines.repartition("batch_id", "file").sortWithinPartitions("batch_id", "file", "place")
     .select("batch_id", "file", "line").write.partitionBy("batch_id", "file").text(f"{folder}/_parts"))

    # Spark names files itself: give each the name that a delivery's file has.
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def name(status) -> None:
        part = status.getPath()
        target = path(f"{folder}/{part.getParent().getParent().getName()}", part.getParent().getName().removeprefix("file="))
        fs.mkdirs(target.getParent())
        if not fs.rename(part, target):
            raise OSError(f"{target.toString()} could not be written")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(name, fs.globStatus(path(f"{folder}/_parts/batch_id=*/file=*/part-*"))))
    fs.delete(path(f"{folder}/_parts"), True)
    return deliveries


def read_delivery_files(spark: SparkSession, folder: str, deliveries: DataFrame) -> Feeds:
    """The feeds out of files laid out as by :func:`write_delivery_files`, with loaded_at from ``deliveries``.

    One scan for each feed covers all deliveries: a file's folder names its delivery. A file is read by one task, as line
    breaks within fields do not let it be split.
    """
    out = {}
    for feed in FEEDS:
        schema = feed_csv_schema(feed).add("batch_id", "long")
        raw = (spark.read.schema(schema).option("basePath", folder)
               .csv(f"{folder}/batch_id=*/{FEED_TABLES[feed]}.csv", header=True, escape='"', multiLine=True, lineSep="\n", mode="FAILFAST"))
        out[feed] = _to_staging(feed, raw.join(deliveries, "batch_id"))
    return Feeds(**out)


def raw_line(feed: str) -> Column:
    """A staging row's business fields joined by commas, in feed column order (NULL as '')."""
    return F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in staging_columns(feed)])


def stage_feeds(feeds: Feeds, out_dir: str | None = None) -> DataFrame:
    """Land the feeds as staging tables and count staged rows per feed and delivery.

    With ``out_dir`` the staging tables stg_sales, stg_churn and stg_ab_test are
    written there as Parquet (replacing earlier contents); rows are not typed,
    validated or dropped.
    """
    if out_dir is not None:
        for feed, df in feeds.items():
            df.select(*[f.name for f in staging_schema(feed).fields]) \
              .write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{STAGING_TABLES[feed]}")
    parts = [df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("staged_rows"))
             .select(F.lit(feed).alias("feed"), "batch_id", "staged_rows")
             for feed, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_staging(spark: SparkSession, staging_dir: str) -> Feeds:
    """Read staging tables written by stage_feeds."""
    base = staging_dir.rstrip("/")
    return Feeds(**{feed: spark.read.schema(staging_schema(feed)).parquet(f"{base}/{STAGING_TABLES[feed]}")
                    for feed in FEEDS})


def preview_staging(feeds: Feeds, n: int = 3) -> DataFrame:
    """The first n rows of each staging table, rendered as CSV-like lines; no order is implied."""
    parts = [df.select(F.lit(feed).alias("feed"), raw_line(feed).alias("raw_line")).limit(n)
             for feed, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
