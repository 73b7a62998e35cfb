"""Customers out of sight for too long leave the warehouse; the totals that they are part of stay."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.parse import date_of_key, year_month
from shopstar.plans.reports import MONEY_SUM
from shopstar.sources.feeds import Feeds, stage_feeds
from shopstar.sources.store import Warehouse, WarehouseStore

#: The customer that forgotten ones' sales and experiments go to.
FORGOTTEN = "FORGOTTEN"


def last_traces(wh: Warehouse) -> DataFrame:
    """(customer_id, last_trace): the latest date that the star holds for each customer; load times do not count."""
    dates = [wh.dim_customer.select("customer_id", F.greatest("first_seen_date", "last_purchase_date").alias("d")),
             wh.fact_churn.select("customer_id", F.greatest("last_order_date", "churn_date").alias("d")),
             # The facts shrink to one row a customer before they meet the others.
             wh.fact_sales.groupBy("customer_id").agg(date_of_key(F.max("date_key")).alias("d")),
             wh.fact_ab_test.groupBy(F.col("user_id").alias("customer_id")).agg(date_of_key(F.max("date_key")).alias("d"))]
    return reduce(DataFrame.unionAll, dates).groupBy("customer_id").agg(F.max("d").alias("last_trace"))


def _renamed(df: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    """The rows with forgotten ids in `column` replaced."""
    known = gone.select(F.col("customer_id").alias(column), F.lit(True).alias("_gone"))
    return df.join(known, column, "left").withColumn(column, F.when(F.col("_gone"), FORGOTTEN).otherwise(F.col(column))).drop("_gone")


def _shared_customer(wh: Warehouse, gone: DataFrame, active_since: dt.date) -> DataFrame:
    """The row of the shared customer, if any customer is forgotten and there is none yet."""
    values: dict[str, Column] = {"customer_id": F.lit(FORGOTTEN), "region": F.lit("Unknown"), "income_band": F.lit("Unknown"), "membership_status": F.lit("Standard"),
                                 "first_seen_date": F.lit(active_since), "is_churned": F.lit(False), "created_at": F.localtimestamp(), "updated_at": F.localtimestamp()}
    row = gone.limit(1).select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in wh.dim_customer.schema.fields))
    return row.join(wh.dim_customer.select("customer_id"), "customer_id", "left_anti")


def forget_customers(spark: SparkSession, store: WarehouseStore, gone: DataFrame, active_since: dt.date) -> Warehouse:
    """Take the customers in ``gone`` (customer_id), none of whom has a sale since ``active_since``, out of the warehouse in one commit.

    Their rows of dim_customer and fact_churn go. Their sales and experiments move to the customer FORGOTTEN; only months of
    fact_sales before ``active_since`` can hold such sales, and only those are written anew. Files of earlier versions
    stay until the warehouse's owner removes them.
    """
    version, live = store.latest()
    wh, token = store.warehouse(version, live), store.new_token(version + 1)
    customers = wh.stored("dim_customer").join(gone, "customer_id", "left_anti").unionByName(_shared_customer(wh, gone, active_since))
    new = {"dim_customer": [store.write(customers, "dim_customer", token)],
           "fact_churn": [store.write(wh.stored("fact_churn").join(gone, "customer_id", "left_anti"), "fact_churn", token)],
           "fact_ab_test": [store.write(_renamed(wh.stored("fact_ab_test"), "user_id", gone), "fact_ab_test", token)]}
    last = active_since.year * 100 + active_since.month
    kept = [p for path in live.get("fact_sales", []) for month, p in store.months(path) if month > last]
    old = _renamed(wh.stored("fact_sales").where(F.col("sale_month") <= last), "customer_id", gone)
    new["fact_sales"] = [*kept, store.write(old.repartition("sale_month", F.pmod("sale_id", F.lit(16))), "fact_sales", token, partition_by=["sale_month"])]
    store.commit(version + 1, {**live, **new})
    return store.warehouse(version + 1, {**live, **new})


def staged_without(feeds: Feeds, gone: DataFrame, folder: str) -> None:
    """Write the staging tables without forgotten ids: their churn rows go, their sales and experiments move to FORGOTTEN."""
    stage_feeds(Feeds(sales=_renamed(feeds.sales, "customer_id", gone), churn=feeds.churn.join(gone, "customer_id", "left_anti"),
                      ab_test=_renamed(feeds.ab_test, "user_id", gone)), folder)


def forget_inactive_customers(feeds: Feeds, wh: Warehouse, folder: str, active_since: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Forget all customers without a trace since ``active_since`` in a copy of the warehouse and its staging tables under ``folder``.

    Returns how many there were for each month of their last trace, and the sales, experiment rows and revenue that moved.
    """
    spark = feeds.sales.sparkSession
    last_traces(wh).where((F.col("last_trace") < F.lit(active_since)) & (F.col("customer_id") != FORGOTTEN)).write.parquet(f"{folder}/forgotten")
    forgotten = spark.read.parquet(f"{folder}/forgotten")
    gone = forgotten.select("customer_id")
    staged_without(feeds, gone, f"{folder}/staging")
    store = WarehouseStore(spark, f"{folder}/warehouse")
    store.commit(1, wh.paths)
    forget_customers(spark, store, gone, active_since)

    sales = wh.fact_sales.groupBy("customer_id").agg(F.count("*").alias("sales"), F.sum("revenue").alias("revenue"))
    tests = wh.fact_ab_test.groupBy(F.col("user_id").alias("customer_id")).agg(F.count("*").alias("tests"))
    return (forgotten.join(sales, "customer_id", "left").join(tests, "customer_id", "left").groupBy(year_month("last_trace").alias("last_trace_month"))
            .agg(F.count("*").alias("customers"), F.coalesce(F.sum("sales"), F.lit(0)).alias("sales_moved"), F.coalesce(F.sum("tests"), F.lit(0)).alias("ab_moved"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue_moved")))
