"""Connected components by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.tables import saved


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Tie every neighbour of a node, and the node itself, to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    ties = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return ties.union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the links (a, b); a component is named by its smallest node.

    Links may repeat, run either way or join a node with itself. Each pass ties larger neighbours, then smaller ones, to the
    smallest neighbour; the number of passes grows with the logarithm of the longest path. No links give no rows.
    """
    now = saved(edges.select("a", "b").where("a != b"), "links")
    state = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = saved(_to_smallest(larger.where("a > b").distinct()), "links")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
