"""Mixing sources to target weights by weighted fair queueing.

Each source sends its documents in a shuffled order, pass after pass. A copy's virtual finish time is the number of
words its source has sent with it, divided by the source's weight; the mix is all copies in the order of that time,
cut where the total budget is spent. A source that has sent every allowed pass drops out, and the others go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm.tables import read_table, running_total, saved, settled, small

WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, passes: int) -> DataFrame:
    """Per source its size, weight and target: the share of `budget` times all sizes that it has sent when the budget is spent.

    Weights repeat over the sources in code point order, null last.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())  # one row a source
    one = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = (one.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int")))
               .withColumn("full_at", passes * F.col("source_size") / F.col("weight")))
    # Sources fill up in the order of full_at; the budget ends before the first that is still open then.
    filling = Window.partitionBy(F.lit(0)).orderBy("full_at", F.col("source").asc_nulls_last())
    rest = budget * F.sum("source_size").over(Window.partitionBy(F.lit(0))) - F.coalesce(F.sum(passes * F.col("source_size")).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ended = weighed.withColumn("ends_at", rest / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))).withColumn("turn", F.row_number().over(filling))
    end = F.coalesce(F.min(F.when(F.col("ends_at") <= F.col("full_at"), F.struct("turn", "ends_at"))).over(Window.partitionBy(F.lit(0))).getField("ends_at"), F.max("full_at").over(Window.partitionBy(F.lit(0))))
    return ended.select("source", "source_size", "weight", F.least(F.col("weight") * end, (passes * F.col("source_size")).cast("double")).alias("target"))


def _cut(copies: DataFrame, budget: float) -> Row | None:
    """The first copy, in the order of (finish, doc_id), of which more than half lies beyond `budget` words; none if all fit in.

    Copies are dealt to ranges of that order. Only the range in which the budget ends is gone through row by row.
    """
    queue = saved(copies.repartitionByRange("finish", "doc_id").withColumn("range", F.spark_partition_id()), "queue")
    sent = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    ranges = queue.groupBy("range").agg(F.sum("size").alias("words")).withColumn("before", F.coalesce(F.sum("words").over(sent), F.lit(0)))
    last = ranges.where(F.col("before") < budget).orderBy(F.desc("range")).first()
    if last is None:
        return queue.orderBy("finish", "doc_id").first()
    own = Window.orderBy("finish", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    within = queue.where(F.col("range") == last.range).withColumn("before", last.before + F.coalesce(F.sum("size").over(own), F.lit(0)))
    beyond = within.where(F.col("before") + F.col("size") / 2 >= budget).orderBy("finish", "doc_id").first()
    return beyond or queue.where(F.col("range") > last.range).orderBy("finish", "doc_id").first()


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, passes: int = 2, seed: int = 17) -> DataFrame:
    """How often the mix takes each document, and when.

    Needs doc_id, source and text; other columns are ignored. A document's size is its number of words between white space,
    0 for null. Returns doc_id, size, source_size, weight, target, copies (0 to `passes`) and finish (virtual finish time of
    the first copy). The mix is all copies in the order of finish times up to the one that exceeds `budget` times all sizes by
    more than half of itself, so a source misses its target by about a document. Reruns give the same plan. An empty table gives no rows.
    """
    sizes = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("turn"))
    sizes = saved(sizes, "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    sent = running_total(sizes, ["source"], "turn", "doc_id", "size", "before")
    aims = saved(targets(sizes, weights, budget, passes), "targets")
    finish = [(F.col("before") + F.col("size") + k * F.col("source_size")) / F.col("weight") for k in range(passes)]
    joined = saved(sent.alias("d").join(small(aims, 200).alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
                   .select("doc_id", "size", "source_size", "weight", "target", F.array(*finish).alias("finishes")), "finish-times")
    end = _cut(joined.select("doc_id", "size", F.explode("finishes").alias("finish")), budget * total)
    if end is None:
        copies = F.lit(passes if total else 0)
    else:
        copies = F.size(F.filter("finishes", lambda t: F.struct(t.alias("finish"), F.col("doc_id")) < F.struct(F.lit(end.finish).alias("finish"), F.lit(end.doc_id).cast("long").alias("doc_id"))))
    return joined.select("doc_id", "size", "source_size", "weight", "target", copies.alias("copies"), F.col("finishes")[0].alias("finish"))


def mixed(docs: DataFrame, **plan_options) -> DataFrame:
    """The documents of the mix with their own columns, each as often as the mix takes it, in the order of virtual finish times."""
    plan = settled(docs.sparkSession, lambda: mixing_plan(docs, **plan_options).where("copies > 0"), "mix")
    again = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("pass")
    taken = (docs.select(F.struct("*").alias("doc")).join(small(plan, 80), F.col("doc.doc_id") == F.col("doc_id"))
             .select("doc", "finish", (F.col("source_size") / F.col("weight")).alias("round"), again))
    return taken.orderBy(F.col("finish") + F.col("pass") * F.col("round"), "doc.doc_id", "pass").select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, next to its source's size and target."""
    plan = mixing_plan(read_table(spark, data_dir, "documents"))
    return plan.orderBy("finish", "doc_id").select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "finish")
