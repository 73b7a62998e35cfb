"""Watching incoming data: feed profiles, repeats, conflicts, dropped and late rows, merge counts.

These jobs read the delivered feeds (and, where they concern what the load did,
the warehouse's load log), so an analyst can see what the load keeps, drops or
overrides without changing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import types as T
from pyspark.sql import functions as F

from shopstar.functions import parse as P
from shopstar.operators.conform import conform_sales
from shopstar.operators.validate import feeds_with_rules, quarantine, violations
from shopstar.plans.reports import MONEY_SUM
from shopstar.schemas import staging_columns
from shopstar.sources.feeds import Feeds
from shopstar.sources.store import Warehouse

# Sales are late when ordered more than this many days before their delivery landed.
LATE_AFTER_DAYS = 30


def validate_deliveries(feeds: Feeds) -> DataFrame:
    """Violating rows per delivery, feed and rule (rules as in the load's validation)."""
    return violations(feeds_with_rules(feeds))


def quarantine_invalid_rows(feeds: Feeds, out_path: str | None = None) -> DataFrame:
    """Every violating feed row once per rule it breaks, rendered as its CSV line.

    With ``out_path`` the rows are also written there (Parquet, partitioned by feed)
    so rejected deliveries can be repaired and resent; valid deliveries are untouched.
    """
    q = quarantine(feeds_with_rules(feeds))
    if out_path is not None:
        q.write.mode("errorifexists").partitionBy("feed").parquet(out_path)
    return q


def feed_column_profile(feeds: Feeds) -> DataFrame:
    """Rows, blanks, distinct non-blank texts and longest value (code points) per feed and column.

    Columns are unpivoted and counted per (column, value) first, so the shuffle
    carries one row per distinct value and task.
    """
    parts = []
    for feed, df in feeds.items():
        cols = staging_columns(feed)
        stack = ", ".join(f"'{c if c != 'ab_group' else 'group'}', `{c}`" for c in cols)
        long = df.select(F.expr(f"stack({len(cols)}, {stack}) AS (column_name, value)"))
        per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        blank = P.is_blank("value")
        g = per_value.groupBy("column_name").agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("bigint").alias("blanks"),
            F.count_if(~blank).alias("distinct_values"),
            F.coalesce(F.max(F.when(~blank, F.length("value"))), F.lit(0)).cast("int").alias("max_length"))
        parts.append(g.select(F.lit(feed).alias("feed"), "column_name", "rows", "blanks", "distinct_values",
                              "max_length"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_feed_rows(feeds: Feeds) -> DataFrame:
    """Per feed and delivery: distinct rows occurring more than once, and surplus rows.

    Rows are counted by their SHA-256 digest, as most differ: a task then holds 32 bytes for each of them, not its texts.
    """
    parts = []
    for feed, df in feeds.items():
        # Each text follows its length, so that rows with other fields never make the same whole.
        fields = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in staging_columns(feed)]
        digests = df.select("batch_id", F.unhex(F.sha2(F.concat(*fields), 256)).alias("digest"))
        counts = digests.groupBy("batch_id", "digest").agg(F.count(F.lit(1)).alias("n"))
        g = counts.groupBy("batch_id").agg(
            F.count_if(F.col("n") > 1).alias("repeated_values"),
            (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("surplus_rows"))
        parts.append(g.where(F.col("repeated_values") > 0)
                     .select(F.lit(feed).alias("feed"), "batch_id", "repeated_values", "surplus_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accepted_deliveries(wh: Warehouse) -> DataFrame:
    """(batch_id, loaded_at, seq) of loaded deliveries in load order; one small row per delivery."""
    log = wh.load_log.where(F.col("status") == "loaded").select("batch_id", "loaded_at")
    return log.withColumn("seq", F.row_number().over(Window.orderBy("loaded_at", "batch_id")).cast("int"))


def accepted_rows(feeds: Feeds, wh: Warehouse) -> Feeds:
    acc = accepted_deliveries(wh).select("batch_id", "seq")
    return feeds.map(lambda f, df: df.join(acc, "batch_id"))


def product_name_conflicts(feeds: Feeds, wh: Warehouse) -> DataFrame:
    """Products delivered under more than one (category, name), with the version dim_product keeps."""
    s = accepted_rows(feeds, wh).sales
    pairs = s.groupBy("product_id", "category", "product_name").agg(F.count(F.lit(1)).alias("n"))
    multi = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
    kept = wh.dim_product.select("product_id", F.col("category").alias("kept_category"),
                                 F.col("product_name").alias("kept_name"))
    j = pairs.join(multi, "product_id").join(kept, "product_id", "left")
    other = ~(F.col("category").eqNullSafe(F.col("kept_category"))
              & F.col("product_name").eqNullSafe(F.col("kept_name")))
    return j.groupBy("product_id", "variants", "kept_category", "kept_name").agg(
        F.coalesce(F.sum(F.when(other, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_other")) \
        .orderBy("product_id")


def sales_region_conflicts(feeds: Feeds, wh: Warehouse) -> DataFrame:
    """Customers whose sales carry more than one region, with the region dim_customer keeps."""
    s = accepted_rows(feeds, wh).sales
    per = s.groupBy("customer_id", "region").agg(F.count(F.lit(1)).alias("n"))
    g = per.groupBy("customer_id").agg(F.count(F.lit(1)).alias("regions"), F.sum("n").cast("bigint").alias("sales"))
    g = g.where("regions > 1")
    kept = wh.dim_customer.select("customer_id", F.col("region").alias("kept_region"))
    return g.join(kept, "customer_id", "left").orderBy("customer_id")


def dropped_rows_report(wh: Warehouse) -> DataFrame:
    """Rows of loaded deliveries left out of the facts: blank-channel sales and unknown-user A/B rows.

    Every other row of a loaded delivery becomes a fact row, so the drops are the
    delivered rows minus the appended rows recorded in the load log.
    """
    log = wh.load_log.where(F.col("status") == "loaded")
    out = log.select("batch_id", F.expr(
        "stack(2, 'sales', 'blank_channel', sales_rows - sales_added,"
        " 'ab_test', 'unknown_user', ab_rows - ab_added) AS (feed, reason, dropped_rows)"))
    return out.where(F.col("dropped_rows") > 0).select(
        "batch_id", "feed", "reason", F.col("dropped_rows").cast("bigint")).orderBy("batch_id", "feed")


def late_sales_by_delivery(feeds: Feeds, wh: Warehouse, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per loaded delivery: sales rows, rows ordered more than late_after_days before landing, their revenue.

    A delivery without sales has a row of zeros.
    """
    s = conform_sales(accepted_rows(feeds, wh).sales.drop("seq"))
    late = F.datediff(F.to_date("loaded_at"), F.col("order_date")) > late_after_days
    g = s.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.count_if(late).alias("late_rows"),
        F.min("order_date").alias("oldest_order_date"),
        F.coalesce(F.sum(F.when(late, F.col("revenue"))), F.lit(0)).cast(MONEY_SUM).alias("late_revenue"))
    all_ = accepted_deliveries(wh).select("batch_id").join(g, "batch_id", "left")
    return all_.na.fill(0, ["sales_rows", "late_rows"]).withColumn(
        "late_revenue", F.coalesce("late_revenue", F.lit(0)).cast(MONEY_SUM)).orderBy("batch_id")


def customer_upsert_counts(feeds: Feeds, wh: Warehouse) -> DataFrame:
    """Per loaded delivery: customers inserted from churn, updated, inserted from sales; fact_churn inserts/updates.

    A customer exists from the first loaded delivery carrying it in either feed
    (churn first within a delivery); its fact_churn row from the first carrying
    it in churn.
    """
    rows = accepted_rows(feeds, wh)
    churn_keys = rows.churn.select("customer_id", "seq").distinct()
    sales_keys = rows.sales.select("customer_id", "seq").distinct()
    first_any = churn_keys.unionByName(sales_keys).groupBy("customer_id").agg(F.min("seq").alias("known_seq"))
    first_churn = churn_keys.groupBy("customer_id").agg(F.min("seq").alias("churn_seq"))
    c = churn_keys.join(first_any, "customer_id").join(first_churn, "customer_id")
    churn_counts = c.groupBy("seq").agg(
        F.count_if(F.col("known_seq") == F.col("seq")).alias("inserted_from_churn"),
        F.count_if(F.col("known_seq") < F.col("seq")).alias("updated"),
        F.count_if(F.col("churn_seq") == F.col("seq")).alias("churn_inserted"),
        F.count_if(F.col("churn_seq") < F.col("seq")).alias("churn_updated"))
    s = sales_keys.join(churn_keys, ["customer_id", "seq"], "left_anti").join(first_any, "customer_id")
    sales_counts = s.groupBy("seq").agg(F.count_if(F.col("known_seq") == F.col("seq")).alias("inserted_from_sales"))
    acc = accepted_deliveries(wh)
    j = acc.join(churn_counts, "seq", "left").join(sales_counts, "seq", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "batch_id",
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in
          ["inserted_from_churn", "updated", "inserted_from_sales", "churn_inserted", "churn_updated"]],
    ).orderBy("batch_id")


def channel_mix_by_sale_region(feeds: Feeds, wh: Warehouse) -> DataFrame:
    """Each channel's share of revenue per region of the sale, over the sales the load appended.

    The sales fact does not keep the region a sale was made in (customers carry
    their own region), so this reads the loaded deliveries' sales rows: those of
    loaded deliveries with a non-blank channel, exactly the rows the fact holds.
    """
    s = conform_sales(accepted_rows(feeds, wh).sales.drop("seq")).where(F.col("channel").isNotNull())
    g = s.groupBy("region", F.col("channel").alias("channel_name")).agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("revenue").alias("revenue"))
    # One row per region and channel: the per-region total is a window over a small aggregate.
    total = F.sum("revenue").over(Window.partitionBy("region"))
    return g.select("region", "channel_name", "sales_count", F.col("revenue").cast(MONEY_SUM).alias("revenue"),
                    F.try_divide(F.col("revenue").cast(T.DoubleType()), total.cast(T.DoubleType()))
                    .alias("revenue_share")).orderBy("region", "channel_name")
