"""Versioned Parquet storage of the star, with atomic commits.

Layout under a warehouse root::

    <root>/<table>/commit=<token>/[sale_month=<yyyymm>/]part-*.parquet
    <root>/_commits/version=<n>/part-*.json     one row per (table, directory) that is live,
                                                 plus the largest fact ids in use

A load writes every changed table under a fresh token, then writes the manifest
of the next version. Until the manifest's job has committed, nothing the load
wrote is visible: readers take the newest manifest, and files under tokens it
does not list (a stopped load's half-written output) are never read. Rewritten
tables (dimensions, fact_churn) have one live token; appended tables
(fact_sales, fact_ab_test, the load log) accumulate one token per commit.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.schemas import LINEAGE_COLUMNS, LOAD_LOG_SCHEMA, STAR_SCHEMAS, STAR_TABLES

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
])

#: The session's setting for files that a task writes at the same time, and its value within :func:`files_kept_open`.
WRITERS, OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", 200

LOAD_LOG = "load_log"
FACT_IDS = {"fact_sales": "sale_id", "fact_ab_test": "ab_test_id"}

log = logging.getLogger(__name__)


def max_id_key(table: str) -> str:
    """Manifest entry of the largest id in use in a table."""
    return f"@max_id:{table}"


def storage_schema(table: str) -> T.StructType:
    """Declared columns plus the lineage columns the table keeps in storage."""
    if table == LOAD_LOG:
        return LOAD_LOG_SCHEMA
    fields = list(STAR_SCHEMAS[table].fields)
    for c in LINEAGE_COLUMNS.get(table, []):
        fields.append(T.StructField(c, T.IntegerType() if c == "sale_month" else T.LongType(), True))
    return T.StructType(fields)


@dataclass
class Warehouse:
    """The eight star tables and the load log, as DataFrames.

    ``tables`` hold the stored columns (declared ones plus lineage such as the
    batch_id a fact row came from); ``table(name)`` gives the declared columns only.
    """

    tables: dict[str, DataFrame]
    load_log: DataFrame
    version: int = 0
    paths: dict[str, list[str]] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return self.tables[name].select(*[f.name for f in STAR_SCHEMAS[name].fields])

    def stored(self, name: str) -> DataFrame:
        return self.tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in STAR_TABLES:
            return self.table(name)
        raise AttributeError(name)


class ConcurrentCommit(RuntimeError):
    """Another load committed the version this load was about to commit."""


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    # The limit tells Spark that there are no rows, so that it leaves out joins with them.
    return spark.createDataFrame([], schema).limit(0)


@contextmanager
def files_kept_open(spark: SparkSession) -> Iterator[None]:
    """Let a task keep one file open for each folder that it writes to, so that rows need no sort; past OPEN_FILES folders it sorts the rest."""
    before = spark.conf.get(WRITERS)
    spark.conf.set(WRITERS, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(WRITERS, before)


def moved_into_place(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder to ``target``; of several callers racing for it exactly one succeeds.

    A rename onto a folder that exists puts the source inside it, on local disks as on HDFS. So
    whoever finds its own folder there has come second: that folder is removed, and the result is False.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    src, dst = path(source), path(target)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    moved = not fs.exists(dst) and fs.rename(src, dst)
    late = path(dst, src.getName())
    if moved and not fs.exists(late):
        return True
    fs.delete(late if moved else src, True)
    return False


class WarehouseStore:
    """A warehouse root directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- manifests -------------------------------------------------------
    def _manifests(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/_commits")
        except AnalysisException:
            return None

    def latest(self) -> tuple[int, dict[str, list[str]]]:
        """Newest committed version and its live directories per table ((0, {}) when none)."""
        m = self._manifests()
        if m is None or "version" not in m.columns:
            return 0, {}
        top = m.agg(F.max("version")).first()[0]
        if top is None:
            return 0, {}
        live: dict[str, list[str]] = {}
        for row in m.where(F.col("version") == top).select("table", "path").collect():
            live.setdefault(row["table"], []).append(row["path"])
        return int(top), {k: sorted(v) for k, v in live.items()}

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return fs.exists(p)

    def commit(self, version: int, live: dict[str, list[str]]) -> None:
        """Publish a version: write its manifest to a hidden folder, then rename it into place.

        Of two loads racing for one version exactly one commits; the other gets ConcurrentCommit.
        """
        rows = [(t, p) for t, paths in sorted(live.items()) for p in paths]
        staged = f"{self.root}/_commits/_pending-{uuid.uuid4().hex}"
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").json(staged)
        if not moved_into_place(self.spark, staged, f"{self.root}/_commits/version={version:08d}"):
            raise ConcurrentCommit(f"version {version} of {self.root} was committed by another load")

    @staticmethod
    def new_token(version: int) -> str:
        return f"{version:08d}-{uuid.uuid4().hex[:12]}"

    # -- tables ----------------------------------------------------------
    def path(self, table: str, token: str) -> str:
        return f"{self.root}/{table}/commit={token}"

    def write(self, df: DataFrame, table: str, token: str, partition_by: list[str] | None = None) -> str:
        """Write a table's rows under a new token; returns the directory to list in the next manifest."""
        cols = [f.name for f in storage_schema(table).fields]
        w = df.select(*cols).write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        out = self.path(table, token)
        start = time.monotonic()
        w.parquet(out)
        log.info("wrote %s in %.2fs", table, time.monotonic() - start)
        return out

    def write_work(self, df: DataFrame, name: str, token: str) -> str:
        """Materialise an intermediate result of a load, cutting its lineage; never read by reports."""
        out = f"{self.root}/_work/{token}/{name}"
        start = time.monotonic()
        df.write.mode("errorifexists").parquet(out)
        log.info("wrote work table %s in %.2fs", name, time.monotonic() - start)
        return out

    def remove_work(self, token: str) -> None:
        """Delete the intermediate results this process wrote under one token (after its commit)."""
        path, fs = self._fs(f"{self.root}/_work/{token}")
        fs.delete(path, True)

    def read(self, table: str, paths: list[str]) -> DataFrame:
        schema = storage_schema(table)
        if not paths:
            return empty_frame(self.spark, schema)
        # One scan for all commits below one root (a copied warehouse also lists another's folders);
        # the base path makes sale_month a partition column. A committed folder that is gone fails the read.
        by_base: dict[str, list[str]] = {}
        for p in paths:
            by_base.setdefault(p.rsplit("/commit=", 1)[0], []).append(p)
        parts = [self.spark.read.schema(schema).option("basePath", base).parquet(*own).select(*[f.name for f in schema.fields])
                 for base, own in by_base.items()]
        return reduce(DataFrame.unionByName, parts)

    def months(self, path: str) -> list[tuple[int, str]]:
        """The months that a committed folder of fact_sales, or of one of its months, holds, each with its own folder."""
        if "/sale_month=" in path:
            return [(int(path.rsplit("=", 1)[1]), path)]
        folder, fs = self._fs(path)
        names = [f.getPath().getName() for f in fs.listStatus(folder) if f.isDirectory()]
        return [(int(n.removeprefix("sale_month=")), f"{path}/{n}") for n in names if n.startswith("sale_month=")]

    def append_table(self, df: DataFrame, table: str) -> int:
        """Append rows to a fact table or the load log as one committed version; returns that version.

        Rows must have the table's stored columns. Loads append through
        ``load_deliveries``; this is for rows that arrive by other means.
        """
        version, live = self.latest()
        token = self.new_token(version + 1)
        partition = ["sale_month"] if table == "fact_sales" else None
        added = self.write(df, table, token, partition_by=partition)
        live.setdefault(table, []).append(added)
        # Later loads continue above these rows' ids; without a mark they look at the table itself.
        if (mark := max_id_key(table)) in live:
            top = self.read(table, [added]).agg(F.max(FACT_IDS[table])).first()[0]
            live[mark] = [str(max(int(live[mark][0]), top or 0))]
        self.commit(version + 1, live)
        return version + 1

    def warehouse(self, version: int, live: dict[str, list[str]]) -> Warehouse:
        """The tables of a version whose live directories are known."""
        tables = {t: self.read(t, live.get(t, [])) for t in STAR_TABLES}
        return Warehouse(tables=tables, load_log=self.read(LOAD_LOG, live.get(LOAD_LOG, [])),
                         version=version, paths=live)

    def open(self) -> Warehouse | None:
        """The newest committed version, or None for a warehouse never committed."""
        version, live = self.latest()
        if version == 0:
            return None
        return self.warehouse(version, live)
