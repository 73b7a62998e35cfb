"""Closed months, active customers of any period and forgotten customers, on delivered data and on small made-up deliveries."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from shopstar import jobs
from shopstar.plans.load import load_deliveries
from shopstar.plans.periods import active_customers_any_period, close_months, daily_customers
from shopstar.plans.retention import FORGOTTEN, forget_inactive_customers
from shopstar.sources.feeds import read_staging
from shopstar.sources.store import WarehouseStore

from tests.builders import at, feeds


def files(folder: str) -> dict:
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(folder) for n in names}


def test_later_deliveries_leave_closed_months_alone(spark, scratch_dir):
    # at(9) is 10 February, the last day on which January is open.
    first = feeds(spark, sales=[{"batch_id": 1, "loaded_at": at(9), "order_date": "2024-01-31"}, {"batch_id": 1, "loaded_at": at(9), "order_date": "2023-12-31", "revenue": "5.00"}])
    both = first.map(lambda feed, df: df.unionByName(feeds(spark, sales=[{"batch_id": 2, "loaded_at": at(10), "order_date": "2024-01-31", "revenue": "7.00"},
                                                                        {"batch_id": 2, "loaded_at": at(10), "order_date": "2024-02-03"}]).get(feed)))
    book = lambda wh: {(r.booked_month, r.channel_name): (r.sales_count, float(r.revenue), float(r.late_revenue)) for r in close_months(spark, wh, f"{scratch_dir}/books").collect()}
    assert book(load_deliveries(spark, first, f"{scratch_dir}/wh")) == {("2024-01", "online"): (2, 15.0, 5.0)}
    before = files(f"{scratch_dir}/books")
    assert book(load_deliveries(spark, both, f"{scratch_dir}/wh")) == {("2024-01", "online"): (2, 15.0, 5.0), ("2024-02", "online"): (2, 17.0, 7.0)}
    assert before.items() <= files(f"{scratch_dir}/books").items()


def test_active_customers_are_near_the_exact_count(spark, sf001):
    got = {(r.day, r.days): r.active_customers for r in jobs.active_customers_any_period(spark, sf001).collect()}
    bought = {}
    for r in jobs.warehouse(spark, sf001).fact_sales.select("date_key", "customer_id").distinct().collect():
        bought.setdefault(dt.datetime.strptime(str(r.date_key), "%Y%m%d").date(), set()).add(r.customer_id)
    first, last = min(bought), max(bought)
    days = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    assert set(got) == {(d, n) for d in days for n in (7, 30, 90, 365)}
    for n in (7, 30, 90, 365):
        inside = Counter()
        for i, day in enumerate(days):
            inside.update(bought.get(day, ()))
            if i >= n:
                inside.subtract(bought.get(days[i - n], ()))
            exact = sum(c > 0 for c in inside.values())
            assert abs(got[day, n] - exact) <= 0.05 * exact


def test_days_without_sales_and_a_warehouse_without_any(spark, scratch_dir):
    one = {"batch_id": 1, "loaded_at": at(0)}
    wh = load_deliveries(spark, feeds(spark, sales=[{**one, "order_date": "2024-01-01"}, {**one, "order_date": "2024-01-05", "customer_id": "C2"}]), f"{scratch_dir}/a")
    got = active_customers_any_period(daily_customers(spark, wh, f"{scratch_dir}/days-a"), wh.dim_date, [1, 3, 5]).collect()
    assert {(r.day.day, r.days): round(r.active_customers) for r in got} == {(d, n): (d - n < 1) + (d == 5) for d in range(1, 6) for n in (1, 3, 5)}
    none = load_deliveries(spark, feeds(spark, churn=[one]), f"{scratch_dir}/b")
    assert active_customers_any_period(daily_customers(spark, none, f"{scratch_dir}/days-b"), none.dim_date).isEmpty()
    assert close_months(spark, none, f"{scratch_dir}/books-b").isEmpty()


def test_forgotten_customers_leave_their_totals(spark, sf001, scratch_dir):
    wh, since = jobs.warehouse(spark, sf001), dt.date(2025, 1, 1)
    report = forget_inactive_customers(jobs.feeds(spark, sf001), wh, scratch_dir, since).collect()
    after = WarehouseStore(spark, f"{scratch_dir}/warehouse").open()
    gone = {r.customer_id for r in spark.read.parquet(f"{scratch_dir}/forgotten").collect()}
    assert gone and sum(r.customers for r in report) == len(gone)
    ids = lambda df, c: Counter(r[0] for r in df.select(c).collect())
    before, now = ids(wh.dim_customer, "customer_id"), ids(after.dim_customer, "customer_id")
    assert now == Counter({c: n for c, n in before.items() if c not in gone} | {FORGOTTEN: 1})
    assert not gone & set(ids(after.fact_churn, "customer_id"))
    assert ids(after.fact_sales, "customer_id")[FORGOTTEN] == sum(r.sales_moved for r in report)
    assert ids(after.fact_ab_test, "user_id")[FORGOTTEN] == sum(r.ab_moved for r in report)
    for table, column in (("fact_sales", "customer_id"), ("fact_ab_test", "user_id")):
        assert not gone & set(ids(after.table(table), column))
        rows = lambda w: Counter(tuple(r) for r in w.table(table).drop(column).collect())
        assert rows(after) == rows(wh)
    staged = read_staging(spark, f"{scratch_dir}/staging")
    for df, column in ((staged.sales, "customer_id"), (staged.churn, "customer_id"), (staged.ab_test, "user_id")):
        assert not gone & set(ids(df, column))
    assert staged.sales.count() == jobs.feeds(spark, sf001).sales.count() and staged.sales.where(F.col("customer_id").isNull()).count() == jobs.feeds(spark, sf001).sales.where(F.col("customer_id").isNull()).count()
