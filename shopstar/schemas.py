"""Declared schemas of the feeds, the staging tables and the star.

Every table has one declared schema; nothing is ever inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Business columns of each delivered feed, in CSV column order.
SALES_COLUMNS = [
    "order_id", "customer_id", "product_id", "channel", "order_date", "category",
    "product_name", "region", "quantity", "unit_price", "revenue", "cost", "gross_profit",
]
CHURN_COLUMNS = [
    "customer_id", "region", "income_band", "membership_status", "total_spend", "num_orders",
    "last_order_date", "days_since_last_order", "engagement_score", "churn_flag", "churn_date",
]
AB_COLUMNS = [
    "user_id", "experiment_name", "group", "converted", "conversion_date", "revenue",
    "page_views", "time_on_site_secs",
]

FEED_COLUMNS = {"sales": SALES_COLUMNS, "churn": CHURN_COLUMNS, "ab_test": AB_COLUMNS}
FEED_TABLES = {"sales": "sales_raw", "churn": "churn_raw", "ab_test": "ab_test_raw"}
FEEDS = ("sales", "churn", "ab_test")

# Staging keeps the A/B column "group" (a reserved word) as "ab_group".
STAGING_RENAMES = {"ab_test": {"group": "ab_group"}}
STAGING_TABLES = {"sales": "stg_sales", "churn": "stg_churn", "ab_test": "stg_ab_test"}


def staging_columns(feed: str) -> list[str]:
    renames = STAGING_RENAMES.get(feed, {})
    return [renames.get(c, c) for c in FEED_COLUMNS[feed]]


def staging_schema(feed: str) -> T.StructType:
    fields = [T.StructField(c, T.StringType(), True) for c in staging_columns(feed)]
    fields.append(T.StructField("batch_id", T.LongType(), False))
    fields.append(T.StructField("loaded_at", T.TimestampNTZType(), False))
    return T.StructType(fields)


def feed_csv_schema(feed: str) -> T.StructType:
    """Schema of a delivered CSV file: every field is text."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS[feed]])


# Staging widths (characters) of the feed fields; 20 unless listed here.
DEFAULT_WIDTH = 20
FIELD_WIDTHS = {
    "sales": {"channel": 50, "category": 50, "region": 50, "product_name": 100},
    "churn": {"region": 50, "churn_flag": 10},
    "ab_test": {"experiment_name": 100, "converted": 10},
}

# Enumerations enforced by CHECK constraints of the warehouse.
INCOME_BANDS = ["Low", "Medium", "High", "Unknown"]
MEMBERSHIP_STATUSES = ["Standard", "Premium"]
AB_GROUPS = ["control", "treatment"]

# Channels present before any delivery, with their fixed ids.
SEED_CHANNELS = [(1, "online"), (2, "store"), (3, "mobile")]

# Calendar covered by dim_date, both ends included.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2030-12-31"

MONEY = T.DecimalType(12, 2)
SCORE = T.DecimalType(5, 2)

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": T.StructType([
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("customer_name", T.StringType(), True),
        T.StructField("region", T.StringType(), False),
        T.StructField("income_band", T.StringType(), False),
        T.StructField("membership_status", T.StringType(), False),
        T.StructField("first_seen_date", T.DateType(), False),
        T.StructField("last_purchase_date", T.DateType(), True),
        T.StructField("is_churned", T.BooleanType(), False),
        T.StructField("created_at", T.TimestampNTZType(), False),
        T.StructField("updated_at", T.TimestampNTZType(), False),
    ]),
    "dim_product": T.StructType([
        T.StructField("product_id", T.StringType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("product_name", T.StringType(), False),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]),
    "dim_date": T.StructType([
        T.StructField("date_key", T.IntegerType(), False),
        T.StructField("full_date", T.DateType(), False),
        T.StructField("year", T.ShortType(), False),
        T.StructField("quarter", T.ShortType(), False),
        T.StructField("month", T.ShortType(), False),
        T.StructField("month_name", T.StringType(), False),
        T.StructField("week", T.ShortType(), False),
        T.StructField("day", T.ShortType(), False),
        T.StructField("day_name", T.StringType(), False),
        T.StructField("is_weekend", T.BooleanType(), False),
    ]),
    "dim_channel": T.StructType([
        T.StructField("channel_id", T.IntegerType(), False),
        T.StructField("channel_name", T.StringType(), False),
    ]),
    "dim_experiment": T.StructType([
        T.StructField("experiment_id", T.IntegerType(), False),
        T.StructField("experiment_name", T.StringType(), False),
        T.StructField("description", T.StringType(), True),
    ]),
    "fact_sales": T.StructType([
        T.StructField("sale_id", T.LongType(), False),
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("product_id", T.StringType(), False),
        T.StructField("date_key", T.IntegerType(), False),
        T.StructField("channel_id", T.IntegerType(), False),
        T.StructField("quantity", T.IntegerType(), False),
        T.StructField("revenue", MONEY, False),
        T.StructField("cogs", MONEY, True),
        T.StructField("gross_profit", MONEY, False),
    ]),
    "fact_churn": T.StructType([
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("churn_flag", T.BooleanType(), False),
        T.StructField("churn_date", T.DateType(), True),
        T.StructField("date_key", T.IntegerType(), True),
        T.StructField("total_spend", MONEY, False),
        T.StructField("num_orders", T.IntegerType(), False),
        T.StructField("engagement_score", SCORE, True),
        T.StructField("satisfaction_score", SCORE, True),
        T.StructField("annual_income_usd", MONEY, True),
        T.StructField("last_order_date", T.DateType(), True),
    ]),
    "fact_ab_test": T.StructType([
        T.StructField("ab_test_id", T.LongType(), False),
        T.StructField("user_id", T.StringType(), False),
        T.StructField("experiment_id", T.IntegerType(), True),
        T.StructField("group_name", T.StringType(), False),
        T.StructField("converted", T.BooleanType(), False),
        T.StructField("date_key", T.IntegerType(), True),
        T.StructField("revenue", MONEY, True),
    ]),
}

STAR_TABLES = [
    "dim_customer", "dim_product", "dim_date", "dim_channel", "dim_experiment",
    "fact_sales", "fact_churn", "fact_ab_test",
]
DIMENSIONS = STAR_TABLES[:5]
APPEND_FACTS = ["fact_sales", "fact_ab_test"]

# Lineage columns kept beside the declared ones in storage (never part of a report).
LINEAGE_COLUMNS = {"fact_sales": ["batch_id", "sale_month"], "fact_ab_test": ["batch_id"]}

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("loaded_at", T.TimestampNTZType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("sales_rows", T.LongType(), False),
    T.StructField("churn_rows", T.LongType(), False),
    T.StructField("ab_rows", T.LongType(), False),
    T.StructField("violating_rows", T.LongType(), False),
    T.StructField("sales_added", T.LongType(), False),
    T.StructField("ab_added", T.LongType(), False),
])
LOAD_LOG_COLUMNS = [f.name for f in LOAD_LOG_SCHEMA.fields]


def star_columns(table: str) -> list[str]:
    return [f.name for f in STAR_SCHEMAS[table].fields]
