"""Validation of deliveries against the warehouse's types, widths, checks and keys.

Every feed row gets the list of rules it breaks:

* ``too_long``: a field longer (in characters) than its staging width;
* ``missing``: a blank required field;
* ``bad_type``: non-blank text that is not a date, integer or decimal where one is loaded;
* ``out_of_range``: a date outside the calendar, quantity <= 0, negative revenue or
  spend, an engagement score of 1000 or more;
* ``bad_value``: non-blank text outside its field's allowed values;
* ``duplicate_key``: a churn row whose customer recurs within its delivery;
* ``no_first_seen``: a churn row with no last order date and no sale of that customer
  in the delivery, which would leave a new customer without a first-seen date.

A delivery is accepted only when none of its rows, in any feed, breaks a rule.
All checks are built-in expressions evaluated in one pass per feed; the two key
rules add one aggregation each.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions import parse as P
from shopstar.operators.conform import TYPED_FIELDS, parsed, with_parsed
from shopstar.schemas import (
    AB_GROUPS,
    CALENDAR_END,
    CALENDAR_START,
    DEFAULT_WIDTH,
    FIELD_WIDTHS,
    INCOME_BANDS,
    MEMBERSHIP_STATUSES,
    staging_columns,
)
from shopstar.sources.feeds import Feeds, raw_line

RULES = ["too_long", "missing", "bad_type", "out_of_range", "bad_value", "duplicate_key", "no_first_seen"]

# Required (non-blank) fields per feed.
REQUIRED = {
    "sales": ["customer_id", "product_id", "order_date", "category", "product_name", "region",
              "quantity", "revenue", "gross_profit"],
    "churn": ["customer_id", "region", "income_band", "membership_status", "total_spend", "num_orders"],
    "ab_test": ["user_id", "experiment_name", "ab_group"],
}
# Typed fields per feed: (column, kind).
TYPED = {
    "sales": [("order_date", "date"), ("quantity", "int"), ("revenue", "dec"), ("cost", "dec"),
              ("gross_profit", "dec")],
    "churn": [("last_order_date", "date"), ("churn_date", "date"), ("num_orders", "int"),
              ("total_spend", "dec"), ("engagement_score", "dec")],
    "ab_test": [("conversion_date", "date"), ("revenue", "dec")],
}


def _any(conds: list[Column]) -> Column:
    """Whether any condition is true; one that is NULL counts as false."""
    return F.coalesce(reduce(or_, conds), F.lit(False))


def _p(c: str) -> Column:
    return F.col(parsed(c))


def _outside_calendar(c: str) -> Column:
    d = _p(c)
    return (d < F.lit(CALENDAR_START).cast("date")) | (d > F.lit(CALENDAR_END).cast("date"))


def _too_long(feed: str) -> Column:
    widths = FIELD_WIDTHS.get(feed, {})
    return _any([F.length(F.col(c)) > F.lit(widths.get(c, DEFAULT_WIDTH)) for c in staging_columns(feed)])


def _missing(feed: str) -> Column:
    return _any([P.is_blank(c) for c in REQUIRED[feed]])


def _type_ok(c: str, kind: str) -> Column:
    # A value fails exactly when parsing fails, as money does that no longer fits once rounded.
    # Only a large but well-formed score is out of range, not mistyped.
    if c == "engagement_score":
        return P.decimal_text_ok(c)
    return _p(c).isNotNull()


def _bad_type(feed: str) -> Column:
    return _any([P.not_blank(c) & ~_type_ok(c, kind) for c, kind in TYPED[feed]])


def _out_of_range(feed: str) -> Column:
    if feed == "sales":
        return _any([_outside_calendar("order_date"), _p("quantity") <= 0, P.negative("revenue")])
    if feed == "churn":
        score = F.col("engagement_score")
        return _any([_outside_calendar("churn_date"), P.negative("total_spend"),
                     score.rlike(P.DECIMAL_PATTERN) & (score.try_cast("decimal(14,4)") >= 1000)])
    return _outside_calendar("conversion_date")


def _bad_value(feed: str) -> Column:
    if feed == "churn":
        return _any([P.not_blank("income_band") & ~F.col("income_band").isin(*INCOME_BANDS),
                     P.not_blank("membership_status") & ~F.col("membership_status").isin(*MEMBERSHIP_STATUSES)])
    if feed == "ab_test":
        return P.not_blank("ab_group") & ~F.col("ab_group").isin(*AB_GROUPS)
    return F.lit(False)


def rule_column(rule: str) -> str:
    return f"_rule_{rule}"


def sales_customer_keys(sales: DataFrame) -> DataFrame:
    """Distinct (batch_id, customer_id) of the sales feed; partial aggregation keeps hot customers cheap."""
    return sales.where(P.not_blank("customer_id")).select("batch_id", "customer_id").distinct()


def with_rules(feed: str, df: DataFrame, sales_keys: DataFrame | None = None) -> DataFrame:
    """Add the parsed ``_p_`` columns, one boolean ``_rule_<rule>`` column per rule and ``violating``.

    Plain boolean columns keep the whole check inside whole-stage code generation. Churn rows also get what else
    ``sales_keys`` holds for their delivery and customer.
    """
    if parsed(next(iter(TYPED_FIELDS[feed]))) not in df.columns:
        df = with_parsed(feed, df)
    flags = {
        "too_long": _too_long(feed),
        "missing": _missing(feed),
        "bad_type": _bad_type(feed),
        "out_of_range": _out_of_range(feed),
        "bad_value": _bad_value(feed),
    }
    if feed == "churn":
        # A fixed number of partitions is not merged into fewer, larger ones: those would sort more rows than fit into memory.
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(partitions, "batch_id", "customer_id")
        key = Window.partitionBy("batch_id", "customer_id")
        df = df.withColumn("_key_rows", F.count(F.lit(1)).over(key))
        flags["duplicate_key"] = P.not_blank("customer_id") & (F.col("_key_rows") > 1)
        if sales_keys is None:
            raise ValueError("churn validation needs the sales feed's customer keys")
        # NULL batch/customer pairs never match, so a blank customer never "has a sale".
        keys = sales_keys.withColumn("_has_sale", F.lit(True))
        df = df.join(keys, ["batch_id", "customer_id"], "left")
        flags["no_first_seen"] = P.is_blank("last_order_date") & F.col("_has_sale").isNull()
    for rule in RULES:
        flags.setdefault(rule, F.lit(False))
    out = df.select("*", *[F.coalesce(flags[r], F.lit(False)).alias(rule_column(r)) for r in RULES])
    out = out.withColumn("violating", _any([F.col(rule_column(r)) for r in RULES]))
    return out.drop("_key_rows", "_has_sale")


def feeds_with_rules(feeds: Feeds) -> Feeds:
    keys = sales_customer_keys(feeds.sales)
    return Feeds(sales=with_rules("sales", feeds.sales),
                 churn=with_rules("churn", feeds.churn, keys),
                 ab_test=with_rules("ab_test", feeds.ab_test))


def _rules_long(df: DataFrame, *keep: str) -> DataFrame:
    """One row per (row, broken rule) of the violating rows."""
    stack = ", ".join(f"'{r}', `{rule_column(r)}`" for r in RULES)
    long = df.where("violating").select(*keep, F.expr(f"stack({len(RULES)}, {stack}) AS (rule, _broken)"))
    return long.where("_broken").drop("_broken")


def violations(checked: Feeds) -> DataFrame:
    """Rows breaking each rule per (batch_id, feed, rule); only counts above zero appear.

    Rule counts are aggregated per delivery in one pass (partial aggregation),
    then turned into rows.
    """
    parts = []
    for feed, df in checked.items():
        counts = df.groupBy("batch_id").agg(*[F.count_if(rule_column(r)).alias(r) for r in RULES])
        stack = ", ".join(f"'{r}', `{r}`" for r in RULES)
        long = counts.select("batch_id", F.lit(feed).alias("feed"),
                             F.expr(f"stack({len(RULES)}, {stack}) AS (rule, rows)"))
        parts.append(long.where(F.col("rows") > 0).select("batch_id", "feed", "rule", F.col("rows").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delivery_status(checked: Feeds) -> DataFrame:
    """One row per delivery: loaded_at, rows per feed, violating rows, accepted flag and load order.

    ``seq`` numbers deliveries 1, 2, ... by (loaded_at, batch_id), the order in
    which they are applied. The result has one row per delivery, which does not
    grow with the data volume.
    """
    per_feed = []
    for feed, df in checked.items():
        per_feed.append(df.groupBy("batch_id").agg(
            F.min("loaded_at").alias(f"_{feed}_loaded_at"),
            F.count(F.lit(1)).alias(f"{feed}_rows"),
            F.count_if("violating").alias(f"_{feed}_bad")))
    out = per_feed[0]
    for p in per_feed[1:]:
        out = out.join(p, "batch_id", "full_outer")
    zero = F.lit(0).cast("bigint")
    out = out.select(
        "batch_id",
        F.least(*[F.col(f"_{f}_loaded_at") for f in ("sales", "churn", "ab_test")]).alias("loaded_at"),
        *[F.coalesce(F.col(f"{f}_rows"), zero).alias(f"{'ab' if f == 'ab_test' else f}_rows")
          for f in ("sales", "churn", "ab_test")],
        (F.coalesce(F.col("_sales_bad"), zero) + F.coalesce(F.col("_churn_bad"), zero)
         + F.coalesce(F.col("_ab_test_bad"), zero)).alias("violating_rows"),
    )
    order = Window.orderBy("loaded_at", "batch_id")
    return out.withColumn("accepted", F.col("violating_rows") == 0) \
              .withColumn("seq", F.row_number().over(order).cast("int"))


def quarantine(checked: Feeds) -> DataFrame:
    """One row per violating feed row and broken rule, with the row rendered as its CSV line."""
    parts = []
    for feed, df in checked.items():
        parts.append(_rules_long(df.withColumn("raw_line", raw_line(feed)), "batch_id", "raw_line")
                     .select(F.lit(feed).alias("feed"), "batch_id", "rule", "raw_line"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
