"""Data-quality checks over the star.

Every check returns a row even when it finds nothing. Checks on one table share
one scan (one aggregation of conditional counts); orphan checks are anti joins
against the dimension's keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.schemas import AB_GROUPS, INCOME_BANDS, STAR_TABLES
from shopstar.sources.store import Warehouse

# Minimum row counts per table: the full calendar, the three seeded channels, one row elsewhere.
MIN_ROWS = {"dim_date": 4018, "dim_channel": 3}

# (check name, fact, fact column, dimension, dimension column, NULL key counts as orphan)
ORPHAN_CHECKS = [
    ("fact_sales: orphan customer_id", "fact_sales", "customer_id", "dim_customer", "customer_id", True),
    ("fact_sales: orphan product_id", "fact_sales", "product_id", "dim_product", "product_id", True),
    ("fact_sales: orphan date_key", "fact_sales", "date_key", "dim_date", "date_key", True),
    ("fact_churn: orphan customer_id", "fact_churn", "customer_id", "dim_customer", "customer_id", True),
    ("fact_churn: orphan date_key", "fact_churn", "date_key", "dim_date", "date_key", False),
    ("fact_ab_test: orphan user_id", "fact_ab_test", "user_id", "dim_customer", "customer_id", True),
    ("fact_ab_test: orphan experiment_id", "fact_ab_test", "experiment_id", "dim_experiment", "experiment_id",
     False),
]

# (check name, table, column)
NULL_CHECKS = [
    ("dim_customer: NULL region", "dim_customer", "region"),
    ("dim_customer: NULL income_band", "dim_customer", "income_band"),
    ("dim_product: NULL category", "dim_product", "category"),
    ("fact_sales: NULL revenue", "fact_sales", "revenue"),
    ("fact_sales: NULL quantity", "fact_sales", "quantity"),
    ("fact_churn: NULL total_spend", "fact_churn", "total_spend"),
    ("fact_ab_test: NULL experiment_id", "fact_ab_test", "experiment_id"),
]


def _rules() -> list[tuple[str, str, Column]]:
    """(check name, table, violation predicate); a NULL never violates."""
    return [
        ("fact_sales: negative revenue", "fact_sales", F.col("revenue") < 0),
        ("fact_sales: zero or negative quantity", "fact_sales", F.col("quantity") <= 0),
        ("fact_churn: churn_date set but churn_flag=false", "fact_churn",
         F.col("churn_date").isNotNull() & ~F.col("churn_flag")),
        ("fact_ab_test: invalid group_name value", "fact_ab_test", ~F.col("group_name").isin(*AB_GROUPS)),
        ("dim_customer: invalid income_band", "dim_customer", ~F.col("income_band").isin(*INCOME_BANDS)),
    ]


def _per_table_counts(wh: Warehouse, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """Evaluate conditional counts grouped by table, one scan per table, one row per check."""
    parts = []
    tables = []
    for _, t, _ in checks:
        if t not in tables:
            tables.append(t)
    for t in tables:
        mine = [(name, cond) for name, tt, cond in checks if tt == t]
        agg = wh.table(t).agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}")
                                for i, (_, cond) in enumerate(mine)])
        stack = ", ".join(f"'{name}', c{i}" for i, (name, _) in enumerate(mine))
        parts.append(agg.selectExpr(f"stack({len(mine)}, {stack}) AS (check_name, issues)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.col("issues").cast("bigint"))


def dq_row_counts(wh: Warehouse) -> DataFrame:
    """Rows of each of the eight tables as ('dw.<table>', row_count), sorted by name."""
    parts = [wh.table(t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(f"dw.{t}").alias("table_name"), "row_count") for t in STAR_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def dq_orphans(wh: Warehouse) -> DataFrame:
    """Fact rows whose foreign key finds no dimension row, for seven relationships.

    Fact keys are counted first (partial aggregation collapses hot keys), so the
    anti join sees at most one row per distinct key and task.
    """
    parts = []
    for name, fact, col, dim, dim_col, null_is_orphan in ORPHAN_CHECKS:
        fk = wh.table(fact).groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("n"))
        keys = wh.table(dim).select(F.col(dim_col).alias("_k"))
        orphans = fk.join(keys, "_k", "left_anti")
        counted = F.col("_k").isNotNull() | F.lit(null_is_orphan)
        cnt = orphans.agg(F.coalesce(F.sum(F.when(counted, F.col("n"))), F.lit(0)).alias("issues"))
        parts.append(cnt.select(F.lit(name).alias("check_name"), F.col("issues").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _nulls() -> list[tuple[str, str, Column]]:
    return [(name, t, F.col(c).isNull()) for name, t, c in NULL_CHECKS]


def dq_nulls(wh: Warehouse) -> DataFrame:
    """NULL counts in seven required or important columns (an empty string is not NULL)."""
    return _per_table_counts(wh, _nulls())


def dq_business_rules(wh: Warehouse) -> DataFrame:
    """Rows breaking five business rules."""
    return _per_table_counts(wh, _rules())


def dq_duplicates(wh: Warehouse) -> DataFrame:
    """Keys occurring more than once in dim_customer and dim_product (a key thrice counts once)."""
    parts = []
    for name, t, key in [("dim_customer: duplicate customer_id", "dim_customer", "customer_id"),
                         ("dim_product: duplicate product_id", "dim_product", "product_id")]:
        dup = wh.table(t).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        parts.append(dup.agg(F.count(F.lit(1)).alias("issues"))
                     .select(F.lit(name).alias("check_name"), F.col("issues").cast("bigint")))
    return parts[0].unionByName(parts[1])


def dq_checks(wh: Warehouse) -> DataFrame:
    """All 21 checks as (check_name, issues); NULLs and business rules of a table share one scan."""
    return dq_orphans(wh).unionByName(_per_table_counts(wh, _nulls() + _rules())).unionByName(dq_duplicates(wh))


def with_status(checks: DataFrame) -> DataFrame:
    return checks.withColumn("status", F.when(F.col("issues") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")))


def dq_report(wh: Warehouse) -> DataFrame:
    """The 21 checks with PASS when issues = 0, else FAIL."""
    return with_status(dq_checks(wh))


def dq_min_rows(wh: Warehouse) -> DataFrame:
    """Row counts with each table's minimum and PASS or FAIL."""
    spark = SparkSession.getActiveSession()
    mins = spark.createDataFrame([(f"dw.{t}", MIN_ROWS.get(t, 1)) for t in STAR_TABLES],
                                 "table_name string, min_rows bigint")
    j = dq_row_counts(wh).join(F.broadcast(mins), "table_name")
    return j.select("table_name", "row_count", "min_rows",
                    F.when(F.col("row_count") >= F.col("min_rows"), F.lit("PASS")).otherwise(F.lit("FAIL"))
                    .alias("status")).orderBy("table_name")


def dq_sanity(wh: Warehouse) -> DataFrame:
    """Positive total revenue, both A/B groups present, both churn outcomes present."""
    rev = wh.fact_sales.agg(F.coalesce(F.sum("revenue") > 0, F.lit(False)).alias("ok"))
    groups = wh.fact_ab_test.agg(
        (F.coalesce(F.bool_or(F.col("group_name") == "control"), F.lit(False))
         & F.coalesce(F.bool_or(F.col("group_name") == "treatment"), F.lit(False))).alias("ok"))
    flags = wh.fact_churn.agg(
        (F.coalesce(F.bool_or("churn_flag"), F.lit(False))
         & F.coalesce(F.bool_or(~F.col("churn_flag")), F.lit(False))).alias("ok"))
    parts = [df.select(F.lit(name).alias("check_name"),
                       F.when(F.col("ok"), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"))
             for name, df in [("total revenue positive", rev), ("ab groups present", groups),
                              ("churn flags mixed", flags)]]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
