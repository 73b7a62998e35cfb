"""Tables that follow an appended fact: each commit of the fact is summarised once, when it is first asked for."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopstar.sources.store import Warehouse, WarehouseStore, empty_frame, moved_into_place


def summaries(spark: SparkSession, wh: Warehouse, table: str, folder: str, summary: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The summaries of all commits of a fact table, kept under ``folder``.

    A new commit adds a folder of its own. Rows that were summarised before are not read again, and their summaries are not
    touched; those of commits that the warehouse no longer lists are left out. Of several runs that summarise one commit, the
    first to finish counts. ``summary`` must depend on the given rows and on their deliveries alone.
    """
    store, kept = WarehouseStore(spark, folder), []
    for commit in wh.paths.get(table, []):
        target = f"{store.root}/commit-{hashlib.sha1(commit.encode()).hexdigest()[:16]}"
        if not store.exists(target):
            staged = f"{store.root}/_pending-{uuid.uuid4().hex}"
            summary(store.read(table, [commit])).write.parquet(staged)
            moved_into_place(spark, staged, target)
        kept.append(target)
    return spark.read.parquet(*kept) if kept else empty_frame(spark, summary(store.read(table, [])).schema)
