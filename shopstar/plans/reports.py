"""Fixed analytical reports over the star.

Joins to the small dimensions (calendar, channels, experiments, products) are
planned by Spark from their stored size, and aggregation is partial before each
shuffle. Where a report needs a customer-level lookup for every sale, sales are
first aggregated per customer (and month), so the guest account and other hot
customers reach the join as a handful of rows, not millions.

Rounding is half away from zero on exact decimals; averages divide exact sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.functions import parse as P
from shopstar.sources.store import Warehouse

MONEY_SUM = T.DecimalType(22, 2)
RATE4 = T.DecimalType(10, 4)
PCT2 = T.DecimalType(10, 2)


def _dec_ratio(num, den, scale: int, dtype: T.DecimalType, factor: int = 1):
    """round(factor * num / den, scale) on exact decimals; 0 when num is 0, NULL when den is 0."""
    n = (num.cast(T.DecimalType(20, 0)) * F.lit(factor)).cast(T.DecimalType(22, 0))
    return F.round(F.try_divide(n, den.cast(T.DecimalType(20, 0))), scale).cast(dtype)


def sales_with_calendar(wh: Warehouse) -> DataFrame:
    # dim_date is a fixed 4,018-row calendar, so broadcasting it is always safe.
    return wh.fact_sales.join(F.broadcast(wh.dim_date), "date_key")


def monthly_revenue_by_channel(wh: Warehouse) -> DataFrame:
    """Sales count, revenue, profit and average order value per calendar month and channel."""
    j = sales_with_calendar(wh).join(wh.dim_channel, "channel_id")
    # month_name follows from (year, month); grouping by it keeps the aggregation hash-based.
    g = j.groupBy("year", "month", F.trim("month_name").alias("month_name"), "channel_name").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("gross_profit").alias("total_profit"))
    return g.select(
        "year", "month", "month_name", "channel_name", "sales_count",
        F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.col("total_profit").cast(MONEY_SUM).alias("total_profit"),
        P.avg_decimal(F.col("total_revenue"), F.col("sales_count"), 2, MONEY_SUM).alias("avg_order_value"),
    ).orderBy("year", "month", "channel_name")


def churn_with_customer(wh: Warehouse) -> DataFrame:
    return wh.fact_churn.join(wh.dim_customer.drop("last_purchase_date"), "customer_id")


def churn_by_membership(wh: Warehouse) -> DataFrame:
    """Customers, churn rate (fraction) and mean total spend per membership status."""
    g = churn_with_customer(wh).groupBy("membership_status").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count_if("churn_flag").alias("churned"),
        F.sum("total_spend").alias("spend"))
    return g.select(
        "membership_status", "customer_count",
        _dec_ratio(F.col("churned"), F.col("customer_count"), 4, RATE4).alias("churn_rate"),
        P.avg_decimal(F.col("spend"), F.col("customer_count"), 2, MONEY_SUM).alias("avg_total_spend"),
    ).orderBy(F.desc("churn_rate"), "membership_status")


def top_products(wh: Warehouse, n: int = 15) -> DataFrame:
    """The n best-selling (category, product name) groups by revenue; ties by category, then name."""
    j = wh.fact_sales.join(wh.dim_product, "product_id")
    g = j.groupBy("category", "product_name").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("gross_profit").cast(MONEY_SUM).alias("total_profit"))
    return g.orderBy(F.desc("total_revenue"), "category", "product_name").limit(n)


def ab_with_experiment(wh: Warehouse) -> DataFrame:
    return wh.fact_ab_test.join(wh.dim_experiment, "experiment_id")


def _ab_counts(wh: Warehouse) -> DataFrame:
    return ab_with_experiment(wh).groupBy("experiment_name", "group_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("converted").alias("converted_rows"),
        F.sum("revenue").alias("revenue"))


def ab_conversion(wh: Warehouse) -> DataFrame:
    """Rows, converted rows and row-based conversion rate per experiment and group."""
    g = _ab_counts(wh)
    return g.select(
        "experiment_name", "group_name",
        F.col("rows").alias("test_users"),
        F.col("converted_rows").alias("converts"),
        _dec_ratio(F.col("converted_rows"), F.col("rows"), 4, RATE4).alias("conversion_rate"),
    ).orderBy("experiment_name", "group_name")


def revenue_by_channel(wh: Warehouse) -> DataFrame:
    """Number of sales, revenue and average order revenue per channel."""
    g = wh.fact_sales.join(wh.dim_channel, "channel_id").groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("num_sales"), F.sum("revenue").alias("total_revenue"))
    return g.select(
        "channel_name", "num_sales",
        F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        P.avg_decimal(F.col("total_revenue"), F.col("num_sales"), 2, MONEY_SUM).alias("avg_order_revenue"),
    ).orderBy(F.desc("total_revenue"), "channel_name")


def churn_by_region(wh: Warehouse) -> DataFrame:
    """Customers, churned customers and churn percentage per customer region."""
    g = churn_with_customer(wh).groupBy("region").agg(
        F.count(F.lit(1)).alias("total_customers"), F.count_if("churn_flag").alias("churned"))
    return g.select(
        "region", "total_customers", "churned",
        _dec_ratio(F.col("churned"), F.col("total_customers"), 2, PCT2, factor=100).alias("churn_rate_pct"),
    ).orderBy(F.desc("churn_rate_pct"), "region")


def ab_conversion_pct(wh: Warehouse) -> DataFrame:
    """Participants, conversions and conversion percentage per experiment and group."""
    g = _ab_counts(wh)
    return g.select(
        "experiment_name", "group_name",
        F.col("rows").alias("participants"),
        F.col("converted_rows").alias("conversions"),
        _dec_ratio(F.col("converted_rows"), F.col("rows"), 2, PCT2, factor=100).alias("conversion_rate_pct"),
    ).orderBy("experiment_name", "group_name")


def ab_conversion_revenue(wh: Warehouse) -> DataFrame:
    """ab_conversion_pct plus each group's total A/B revenue."""
    g = _ab_counts(wh)
    return g.select(
        "experiment_name", "group_name",
        F.col("rows").alias("participants"),
        F.col("converted_rows").alias("conversions"),
        _dec_ratio(F.col("converted_rows"), F.col("rows"), 2, PCT2, factor=100).alias("conversion_rate_pct"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
    ).orderBy("experiment_name", "group_name")


def monthly_revenue_trend(wh: Warehouse) -> DataFrame:
    """Sale lines, revenue and gross profit per calendar month, all channels together."""
    g = sales_with_calendar(wh).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("num_orders"),
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("gross_profit").cast(MONEY_SUM).alias("total_gross_profit"))
    return g.orderBy("year", "month")


def revenue_by_category_month(wh: Warehouse) -> DataFrame:
    """Sales, units, revenue and profit per product category and calendar month."""
    j = sales_with_calendar(wh).join(wh.dim_product.select("product_id", "category"), "product_id")
    g = j.groupBy("category", "year", "month").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("gross_profit").cast(MONEY_SUM).alias("total_profit"))
    return g.orderBy("category", "year", "month")


# ---------------------------------------------------------------------------
# Customer-level reports
# ---------------------------------------------------------------------------
def sales_per_customer(wh: Warehouse) -> DataFrame:
    """(customer_id, sales_count, revenue, last_date_key), aggregated before any customer join."""
    return wh.fact_sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("revenue").alias("revenue"),
        F.max("date_key").alias("last_date_key"))


def sales_per_customer_month(wh: Warehouse) -> DataFrame:
    """(customer_id, year_month, sales, revenue): one row per customer and month with sales."""
    s = wh.fact_sales.select("customer_id", "revenue", P.date_of_key("date_key").alias("d"))
    return s.groupBy("customer_id", P.year_month("d").alias("year_month")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("revenue").alias("revenue"))


def monthly_active_customers(wh: Warehouse) -> DataFrame:
    """Distinct buying customers, sales and newly seen buying customers per month (exact)."""
    cm = sales_per_customer_month(wh)
    first = wh.dim_customer.select("customer_id", P.year_month("first_seen_date").alias("first_month"))
    j = cm.join(first, "customer_id", "left")
    return j.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("sales").cast("bigint").alias("sales_count"),
        F.count_if(F.col("first_month") == F.col("year_month")).alias("new_customers"),
    ).orderBy("year_month")


def customer_360(wh: Warehouse) -> DataFrame:
    """One profile per customer: attributes, sales totals, churn snapshot and experiment participation."""
    sales = sales_per_customer(wh)
    ab = wh.fact_ab_test.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.count_distinct("experiment_id").alias("experiments"),
        F.count_if("converted").alias("conversions"))
    churn = wh.fact_churn.select("customer_id", "total_spend", "num_orders")
    j = (wh.dim_customer.join(sales, "customer_id", "left")
         .join(churn, "customer_id", "left").join(ab, "customer_id", "left"))
    return j.select(
        "customer_id", "region", "income_band", "membership_status", "first_seen_date", "is_churned",
        F.coalesce("sales_count", F.lit(0)).cast("bigint").alias("sales_count"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        P.date_of_key("last_date_key").alias("last_sale_date"),
        "total_spend", "num_orders",
        F.coalesce("experiments", F.lit(0)).cast("bigint").alias("experiments"),
        F.coalesce("conversions", F.lit(0)).cast("bigint").alias("conversions"),
    )


def cohort_retention(wh: Warehouse) -> DataFrame:
    """Share of each first-seen monthly cohort buying in each month relative to the cohort month."""
    cust = wh.dim_customer.where(F.col("first_seen_date").isNotNull()).select(
        "customer_id", P.year_month("first_seen_date").alias("cohort"),
        F.year("first_seen_date").alias("cy"), F.month("first_seen_date").alias("cm"))
    sizes = cust.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = sales_per_customer_month(wh).select("customer_id", "year_month").join(cust, "customer_id")
    active = active.select(
        "cohort",
        ((F.substring("year_month", 1, 4).cast("int") - F.col("cy")) * 12
         + (F.substring("year_month", 6, 2).cast("int") - F.col("cm"))).cast("int").alias("months_since"))
    # A customer has one cohort and one row a month, so rows count customers.
    g = active.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active"))
    return g.join(sizes, "cohort").select(
        "cohort", "months_since", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    ).orderBy("cohort", "months_since")


def spend_reconciliation(wh: Warehouse) -> DataFrame:
    """Each churn-feed customer's reported spend and orders against the sales loaded for them."""
    sales = sales_per_customer(wh)
    j = wh.fact_churn.select("customer_id", "total_spend", "num_orders").join(sales, "customer_id", "left")
    rev = F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM)
    return j.select(
        "customer_id",
        F.col("total_spend").alias("reported_spend"),
        F.col("num_orders").alias("reported_orders"),
        rev.alias("sales_revenue"),
        F.coalesce("sales_count", F.lit(0)).cast("bigint").alias("sales_lines"),
        (F.col("total_spend") - rev).cast(T.DecimalType(23, 2)).alias("spend_gap"),
    )
