"""Which customers churn most, and what experiments did: segments, effects on churn, intervals by resampling."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.sources.store import Warehouse

FACTORS = ["membership_status", "region", "income_band", "spend_bin", "engagement_bin"]
RESAMPLES = 20_000


def churn_risk_segments(wh: Warehouse, min_share: float = 0.01) -> DataFrame:
    """Combinations of customer attributes with more churn than any part of the combination explains.

    A segment gives one to five of FACTORS and leaves the others open (NULL). It is listed if it holds ``min_share`` of all
    customers and its churn rate is above that of every segment with one factor less. Customers are first counted
    per full combination; the segments add those counts up, and few are large enough to be compared.
    """
    def step(c: str, width: int):
        return (F.floor(F.col(c) / width) * width).cast("bigint").cast("string")

    customers = wh.fact_churn.join(wh.dim_customer.select("customer_id", *FACTORS[:3]), "customer_id").select(
        *FACTORS[:3], step("total_spend", 100).alias("spend_bin"), F.coalesce(step("engagement_score", 10), F.lit("missing")).alias("engagement_bin"), "churn_flag")
    cells = customers.groupBy(*FACTORS).agg(F.count("*").alias("n"), F.count_if("churn_flag").alias("c"))
    segments = cells.cube(*FACTORS).agg(F.sum("n").alias("customers"), F.sum("c").alias("churned"), F.grouping_id().alias("open"))
    everyone = F.max(F.when(F.col("open") == 2 ** len(FACTORS) - 1, F.col("customers"))).over(Window.partitionBy(F.lit(0)))
    # At most 1 / min_share segments for each choice of open factors are left, those that they are compared with among them.
    large = segments.where("customers > 0").withColumn("everyone", everyone).where(F.col("customers") >= F.lit(min_share) * F.col("everyone"))
    key = lambda cols: F.to_json(F.array(*cols))
    wider = [F.when(F.col(f).isNotNull(), key([F.lit(None).cast("string") if g == f else F.col(g) for g in FACTORS])) for f in FACTORS]
    compared = large.withColumn("key", key(FACTORS)).withColumn("wider", F.explode(F.filter(F.array(*wider), lambda k: k.isNotNull())))
    than = large.select(key(FACTORS).alias("wider"), F.col("customers").alias("of"), F.col("churned").alias("lost"))
    above = F.min(F.col("churned").cast("decimal(38,0)") * F.col("of") > F.col("lost").cast("decimal(38,0)") * F.col("customers"))
    return (compared.join(than, "wider").groupBy(*FACTORS, "customers", "churned").agg(above.alias("above")).where("above")
            .select(*FACTORS, "customers", "churned", (F.col("churned") / F.col("customers")).alias("churn_rate")))


def experiment_effect_on_churn(wh: Warehouse) -> DataFrame:
    """Churn of each experiment's customers by group, the difference and its 95% margin.

    A customer counts once for an experiment, and not at all if it was in both groups.
    """
    enrolled = wh.fact_ab_test.groupBy("experiment_id", F.col("user_id").alias("customer_id")).agg(F.min("group_name").alias("group"), F.max("group_name").alias("other")).where(F.col("group") == F.col("other"))
    known = enrolled.join(wh.fact_churn.select("customer_id", "churn_flag"), "customer_id").join(wh.dim_experiment, "experiment_id")
    counts = [a.alias(f"{g}_{n}") for g in ("control", "treatment") for n, a in (("customers", F.count_if(F.col("group") == g)), ("churned", F.count_if((F.col("group") == g) & F.col("churn_flag"))))]
    both = known.groupBy("experiment_name").agg(*counts).where("control_customers > 0 and treatment_customers > 0")
    pc, pt = F.col("control_churned") / F.col("control_customers"), F.col("treatment_churned") / F.col("treatment_customers")
    return both.select("experiment_name", "control_customers", "treatment_customers", pc.alias("control_churn_rate"), pt.alias("treatment_churn_rate"), (pt - pc).alias("difference"),
                       (1.96 * F.sqrt(pc * (1 - pc) / F.col("control_customers") + pt * (1 - pt) / F.col("treatment_customers"))).alias("margin")).orderBy("experiment_name")


def ab_lift_resampled(wh: Warehouse, resamples: int = RESAMPLES, seed: int = 1) -> DataFrame:
    """Each experiment's lift in conversions per user, with a 95% interval that holds when users enrol repeatedly.

    Users are resampled with all their rows. All that matters of a user is its number of conversions, so it is enough to
    draw how many users of each number a resample has; Python only sees those counts. The order of the data has no effect.
    """
    users = wh.fact_ab_test.join(wh.dim_experiment, "experiment_id").groupBy("experiment_name", "group_name", "user_id").agg(F.count_if("converted").alias("conversions"))
    counts = users.groupBy("experiment_name", "group_name", "conversions").agg(F.count("*").alias("users"))

    def interval(experiment: pd.DataFrame) -> pd.DataFrame:
        name, size, lift, drawn = experiment["experiment_name"].iloc[0], [], 0.0, 0.0
        for sign, group in ((-1, "control"), (1, "treatment")):
            own = experiment[experiment["group_name"] == group].sort_values("conversions")
            n, value = own["users"].to_numpy(), own["conversions"].to_numpy()
            size.append(int(n.sum()))
            if not size[-1]:
                return pd.DataFrame(columns=columns)
            rng = np.random.default_rng([seed, sign + 1, zlib.crc32(name.encode())])
            lift += sign * (n @ value) / size[-1]
            drawn = drawn + sign * (rng.multinomial(size[-1], n / size[-1], resamples) @ value) / size[-1]
        return pd.DataFrame([[name, *size, lift, *np.quantile(drawn, [0.025, 0.975])]], columns=columns)

    columns = ["experiment_name", "control_users", "treatment_users", "lift", "lift_low", "lift_high"]
    return counts.groupBy("experiment_name").applyInPandas(interval, "experiment_name string, control_users bigint, treatment_users bigint, lift double, lift_low double, lift_high double").orderBy("experiment_name")
