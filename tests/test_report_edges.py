"""Rounding, ties and blank-versus-zero in the reports, on hand-built stars."""

from __future__ import annotations

from decimal import Decimal

from shopstar.plans import dashboards as D
from shopstar.plans import reports as R
from shopstar.plans.load import calendar, seed_channels, warehouse_from_frames


def _sales(spark, rows):
    return spark.createDataFrame(
        rows, "sale_id bigint, customer_id string, product_id string, date_key int, channel_id int, quantity int, "
              "revenue decimal(12,2), gross_profit decimal(12,2)")


def test_average_of_exact_decimals_rounds_once(spark):
    # 10,000 sales of 0.01 and 10,001 of 0.00: the true mean 0.0049997... rounds to 0.00.
    rows = [(i, "C1", "P1", 20240105, 1, 1, Decimal("0.01"), Decimal("0.00")) for i in range(10_000)]
    rows += [(20_000 + i, "C1", "P1", 20240105, 1, 1, Decimal("0.00"), Decimal("0.00")) for i in range(10_001)]
    wh = warehouse_from_frames({"fact_sales": _sales(spark, rows), "dim_date": calendar(spark),
                                "dim_channel": seed_channels(spark)}, spark)
    r = R.monthly_revenue_by_channel(wh).first()
    assert r["sales_count"] == 20_001 and r["total_revenue"] == Decimal("100.00")
    assert r["avg_order_value"] == Decimal("0.00") and r["month_name"] == "January"
    assert R.revenue_by_channel(wh).first()["avg_order_revenue"] == Decimal("0.00")


def test_top_products_breaks_ties_by_category_then_name(spark):
    prod = spark.createDataFrame(
        [(f"P{i}", "B" if i % 2 else "A", f"name{i:02d}") for i in range(20)],
        "product_id string, category string, product_name string")
    sales = _sales(spark, [(i, "C1", f"P{i}", 20240105, 1, 1, Decimal("5.00"), Decimal("1.00")) for i in range(20)])
    wh = warehouse_from_frames({"fact_sales": sales, "dim_product": prod}, spark)
    got = [(r["category"], r["product_name"]) for r in R.top_products(wh).collect()]
    expected = sorted((("B" if i % 2 else "A"), f"name{i:02d}") for i in range(20))[:15]
    assert got == expected


def test_sql_reports_say_zero_where_dashboards_say_blank(spark):
    churn = spark.createDataFrame([("C1", False, Decimal("10.00")), ("C2", False, Decimal("20.00"))],
                                  "customer_id string, churn_flag boolean, total_spend decimal(12,2)")
    cust = spark.createDataFrame([("C1", "Premium", "East"), ("C2", "Premium", "West")],
                                 "customer_id string, membership_status string, region string")
    wh = warehouse_from_frames({"fact_churn": churn, "dim_customer": cust}, spark)
    r = R.churn_by_membership(wh).first()
    assert r["churn_rate"] == Decimal("0.0000") and r["avg_total_spend"] == Decimal("15.00")
    assert D.churn_rate_by_segment(wh).count() == 0
    cards = D.churn_kpi_cards(wh).first()
    assert cards["churn_rate"] is None and cards["total_customers"] == 2 and cards["churned_revenue"] is None
    regions = {r["region"]: r["churn_rate_pct"] for r in R.churn_by_region(wh).collect()}
    assert regions == {"East": Decimal("0.00"), "West": Decimal("0.00")}


def test_lift_treats_one_blank_side_as_zero(spark):
    exp = spark.createDataFrame([(1, "exp_a"), (2, "exp_b")], "experiment_id int, experiment_name string")
    ab = spark.createDataFrame(
        [(1, "C1", 1, "control", False), (2, "C2", 1, "treatment", True),
         (3, "C3", 2, "control", False), (4, "C4", 2, "treatment", False)],
        "ab_test_id bigint, user_id string, experiment_id int, group_name string, converted boolean")
    wh = warehouse_from_frames({"fact_ab_test": ab, "dim_experiment": exp}, spark)
    rows = {r["experiment_name"]: r for r in D.ab_lift_by_experiment(wh).collect()}
    assert set(rows) == {"exp_a"}                 # exp_b has no conversion at all: every value blank
    assert rows["exp_a"]["control_rate"] is None and rows["exp_a"]["lift"] == 1.0
    assert rows["exp_a"]["lift_pct"] is None
