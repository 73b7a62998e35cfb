"""Copying the star to and from a relational database over JDBC.

Dashboards that import from a database read the tables published here. Writes
go through Spark's JDBC sink (one connection per task, batched inserts); reads
of large tables are split on a numeric column into parallel range queries.
The database URL, user and password are parameters; nothing is assumed about
a particular server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.schemas import STAR_TABLES
from shopstar.sources.store import Warehouse

# Numeric columns that split each table's read into ranges.
SPLIT_COLUMNS = {"fact_sales": "sale_id", "fact_ab_test": "ab_test_id", "dim_date": "date_key",
                 "dim_channel": "channel_id", "dim_experiment": "experiment_id"}


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                mode: str = "overwrite", batch_size: int = 10_000) -> None:
    """Write a DataFrame to a database table (mode 'overwrite' recreates it, 'append' adds rows)."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)


def publish_star(wh: Warehouse, url: str, schema: str = "dw", properties: dict[str, str] | None = None,
                 tables: list[str] | None = None) -> list[str]:
    """Copy the star's tables (declared columns only) into ``schema`` of the database; returns the names."""
    written = []
    for t in tables or STAR_TABLES:
        name = f"{schema}.{t}" if schema else t
        write_table(wh.table(t), url, name, properties)
        written.append(name)
    return written


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               split_column: str | None = None, partitions: int = 8) -> DataFrame:
    """Read a database table; with a split column the read runs as parallel range queries."""
    props = dict(properties or {})
    base = table.split(".")[-1]
    split_column = split_column or SPLIT_COLUMNS.get(base)
    if split_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b",
                             properties=props).select(F.col("lo").cast("long"), F.col("hi").cast("long")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=bounds["lo"], upperBound=bounds["hi"] + 1,
                           numPartitions=partitions, properties=props)
