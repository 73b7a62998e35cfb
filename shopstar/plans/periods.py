"""Figures by period that stay cheap and stable as deliveries arrive: closed months, and active customers of any period."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.parse import date_of_key, year_month
from shopstar.plans.reports import MONEY_SUM
from shopstar.sources.store import Warehouse
from shopstar.sources.summaries import summaries

#: Registers of a day's sketch, as a power of two: the standard error of a merged count is about 0.8%.
SKETCH_BITS = 14


def close_months(spark: SparkSession, wh: Warehouse, folder: str, close_after_days: int = 10) -> DataFrame:
    """Sales, revenue and profit by the month in which they are booked, and channel.

    A month stays open for ``close_after_days`` days after its last one. A sale is booked in its own month if that is open when
    its delivery lands, else in the oldest month then open; ``late_revenue`` is what came from earlier months. The booked months
    are kept under ``folder``, which must be used with one value of ``close_after_days``. Later deliveries add to open months
    and leave the files of closed ones alone.
    """
    # One row a delivery, also where one was applied again.
    landed = (wh.load_log.where("status = 'loaded'").groupBy("batch_id")
              .agg(year_month(F.date_sub(F.min("loaded_at").cast("date"), close_after_days)).alias("oldest_open")))

    def booked(sales: DataFrame) -> DataFrame:
        # Few rows for each delivery are left before they meet its landing time.
        own = (sales.groupBy("batch_id", "channel_id", year_month(date_of_key("date_key")).alias("sold_month"))
               .agg(F.count("*").alias("sales_count"), *(F.sum(c).cast(MONEY_SUM).alias(c) for c in ("revenue", "gross_profit"))))
        month = F.greatest("sold_month", "oldest_open")
        return own.join(landed, "batch_id").groupBy(month.alias("booked_month"), "channel_id").agg(
            F.sum("sales_count").alias("sales_count"), *(F.sum(c).cast(MONEY_SUM).alias(c) for c in ("revenue", "gross_profit")),
            F.sum(F.when(F.col("sold_month") < month, F.col("revenue")).otherwise(0)).cast(MONEY_SUM).alias("late_revenue"))

    books = summaries(spark, wh, "fact_sales", folder, booked)
    return (books.join(wh.dim_channel, "channel_id").groupBy("booked_month", "channel_name")
            .agg(F.sum("sales_count").alias("sales_count"), *(F.sum(c).cast(MONEY_SUM).alias(c) for c in ("revenue", "gross_profit", "late_revenue"))))


def daily_customers(spark: SparkSession, wh: Warehouse, folder: str) -> DataFrame:
    """(day, customers): a mergeable sketch of each day's distinct customers, kept under ``folder`` and extended by new sales."""
    parts = summaries(spark, wh, "fact_sales", folder, lambda sales: sales.groupBy(date_of_key("date_key").alias("day"))
                      .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers")))
    return parts.groupBy("day").agg(F.hll_union_agg("customers").alias("customers"))


def active_customers_any_period(daily: DataFrame, calendar: DataFrame, lengths: Iterable[int] = (7, 30, 90, 365)) -> DataFrame:
    """About how many different customers bought in the periods of so many days that end with each day.

    ``daily`` is that of :func:`daily_customers`; no sales are read. Days run from the first to the last with sales. Sketches
    count a customer once however often they are merged, so a period is merged from two shorter ones that may overlap: twice the
    length takes one more step.
    """
    ends = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = calendar.select(F.col("full_date").alias("day")).join(F.broadcast(ends), F.col("day").between(F.col("first"), F.col("last"))).select("day")
    periods, reach, counts = daily, 1, None
    for length in sorted(set(lengths)):
        while reach < length:
            more = min(reach, length - reach)
            periods = periods.select(F.explode(F.array("day", F.date_add("day", more))).alias("day"), "customers").groupBy("day").agg(F.hll_union_agg("customers").alias("customers"))
            reach += more
        own = periods.select("day", F.lit(length).alias("days"), F.hll_sketch_estimate("customers").alias("n"))
        counts = own if counts is None else counts.unionAll(own)
    asked = days.select("day", F.explode(F.array(*map(F.lit, sorted(set(lengths))))).alias("days"))
    return asked.join(counts, ["day", "days"], "left").select("day", "days", F.coalesce("n", F.lit(0)).cast("double").alias("active_customers"))
