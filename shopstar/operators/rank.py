"""Scores by rank over any number of rows, without sorting them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values are first counted in about this many ranges; only the ranges that hold a cut are looked into.
RANGES = 200


def rank_cuts(df: DataFrame, value: str, parts: int = 5) -> tuple[list, int, int]:
    """The least value of each score from 2 on, with the numbers of non-NULL values and of rows.

    A value v scores 1 + floor(parts * W / N) with W of the N rows below v, so score j + 1 begins at the
    least value with W >= j * N / parts. Scores that no value reaches have the cut None.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    n = df.count()
    edges = sorted(set(counts.select(F.col("v").cast("double").alias("v"))
                       .approxQuantile("v", [i / RANGES for i in range(1, RANGES)], 0.1 / RANGES)))
    bucket = F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges]), lambda e: e <= F.col("v").cast("double")))
    bucketed = counts.withColumn("bucket", bucket if edges else F.lit(0))
    # One row per range.
    ranges = bucketed.groupBy("bucket").agg(F.sum("n").alias("n"), F.min("v").alias("first")).orderBy("bucket").collect()

    before, total = {}, 0
    for r in ranges:
        before[r["bucket"]] = total
        total += r["n"]
    needed = [-(-j * n // parts) for j in range(1, parts)]
    inside = {t: max((b for b, s in before.items() if s < t), default=None) for t in needed}
    wanted = sorted({b for b in inside.values() if b is not None})
    below = F.coalesce(F.sum("n").over(Window.partitionBy("bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = bucketed.where(F.col("bucket").isin(wanted)).withColumn("below", below)
    found = ranked.groupBy("bucket").agg(*[
        F.min(F.when(F.col("below") >= t - F.coalesce(*[F.when(F.col("bucket") == b, F.lit(before[b])) for b in wanted]), F.col("v"))).alias(f"t{i}")
        for i, t in enumerate(needed)]).collect() if wanted else []
    by_bucket = {r["bucket"]: r for r in found}
    cuts = []
    for i, t in enumerate(needed):
        b = inside[t]
        cut = by_bucket[b][f"t{i}"] if b is not None else None
        cuts.append(cut if cut is not None else next((r["first"] for r in ranges if b is None or r["bucket"] > b), None))
    return cuts, total, n


def rank_score(df: DataFrame, value: str, parts: int = 5) -> Column:
    """A column for ``df``: 1 to ``parts`` by the share of rows with a smaller ``value``; equal values score alike.

    NULL counts as larger than any value. Each row is compared with the cuts, so no join or sort moves it.
    """
    cuts, known, n = rank_cuts(df, value, parts)
    reached = [F.when(F.col(value) >= F.lit(c), 1).otherwise(0) for c in cuts if c is not None]
    score = sum(reached, F.lit(1)) if reached else F.lit(1)
    return F.when(F.col(value).isNull(), F.lit(1 + parts * known // max(n, 1))).otherwise(score).cast("int")
