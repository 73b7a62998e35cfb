"""Quality checks report planted defects exactly and still return a row when there are none."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopstar.plans.load import calendar, warehouse_from_frames
from shopstar.plans.quality import dq_business_rules, dq_duplicates, dq_min_rows, dq_nulls, dq_orphans, dq_report, \
    dq_sanity


def _issues(df):
    return {r["check_name"]: r["issues"] for r in df.collect()}


def test_empty_star_gives_a_zero_row_per_check(spark):
    wh = warehouse_from_frames({}, spark)
    report = _issues(dq_report(wh))
    assert len(report) == 21 and set(report.values()) == {0}
    assert {r["check_name"]: r["status"] for r in dq_sanity(wh).collect()} == {
        "total revenue positive": "FAIL", "ab groups present": "FAIL", "churn flags mixed": "FAIL"}
    assert {r["table_name"]: r["status"] for r in dq_min_rows(wh).collect()}["dw.dim_date"] == "FAIL"


def test_planted_defects_are_counted(spark):
    ts = dt.datetime(2024, 1, 1)
    cust = spark.createDataFrame(
        [("C1", "North", "Low", "Standard", dt.date(2024, 1, 1), False, ts, ts),
         ("C1", "North", "Low", "Standard", dt.date(2024, 1, 1), False, ts, ts),
         ("C1", "North", "Low", "Standard", dt.date(2024, 1, 1), False, ts, ts),
         ("C2", None, "Gold", "Standard", dt.date(2024, 1, 1), False, ts, ts)],
        "customer_id string, region string, income_band string, membership_status string, first_seen_date date, "
        "is_churned boolean, created_at timestamp_ntz, updated_at timestamp_ntz")
    prod = spark.createDataFrame([("P1", "Books", "Atlas", ts)],
                                 "product_id string, category string, product_name string, created_at timestamp_ntz")
    sales = spark.createDataFrame(
        [(1, "C1", "P1", 20240101, 1, 1, Decimal("5.00"), Decimal("-1.00")),
         (2, "C9", "P9", 19990101, 1, 0, Decimal("-5.00"), Decimal("1.00")),
         (3, None, "P1", 20240101, 1, 2, None, Decimal("1.00"))],
        "sale_id bigint, customer_id string, product_id string, date_key int, channel_id int, quantity int, "
        "revenue decimal(12,2), gross_profit decimal(12,2)")
    churn = spark.createDataFrame(
        [("C1", False, dt.date(2024, 5, 1), None, Decimal("1.00"), 1), ("C7", True, None, 20991231, None, 1)],
        "customer_id string, churn_flag boolean, churn_date date, date_key int, total_spend decimal(12,2), "
        "num_orders int")
    ab = spark.createDataFrame(
        [(1, "C1", None, "control", False), (2, "C8", 5, "Control", True), (3, "C2", None, "", False)],
        "ab_test_id bigint, user_id string, experiment_id int, group_name string, converted boolean")
    wh = warehouse_from_frames({"dim_customer": cust, "dim_product": prod, "dim_date": calendar(spark),
                                "fact_sales": sales, "fact_churn": churn, "fact_ab_test": ab}, spark)
    assert _issues(dq_orphans(wh)) == {
        "fact_sales: orphan customer_id": 2,   # C9, and the NULL key
        "fact_sales: orphan product_id": 1, "fact_sales: orphan date_key": 1,
        "fact_churn: orphan customer_id": 1, "fact_churn: orphan date_key": 1,
        "fact_ab_test: orphan user_id": 1,
        "fact_ab_test: orphan experiment_id": 1,   # NULL ids are not orphans
    }
    assert _issues(dq_nulls(wh)) == {
        "dim_customer: NULL region": 1, "dim_customer: NULL income_band": 0, "dim_product: NULL category": 0,
        "fact_sales: NULL revenue": 1, "fact_sales: NULL quantity": 0, "fact_churn: NULL total_spend": 1,
        "fact_ab_test: NULL experiment_id": 2}
    assert _issues(dq_business_rules(wh)) == {
        "fact_sales: negative revenue": 1, "fact_sales: zero or negative quantity": 1,
        "fact_churn: churn_date set but churn_flag=false": 1, "fact_ab_test: invalid group_name value": 2,
        "dim_customer: invalid income_band": 1}
    assert _issues(dq_duplicates(wh)) == {"dim_customer: duplicate customer_id": 1,
                                          "dim_product: duplicate product_id": 0}
