"""Measures sliced by attributes agree with the dashboard datasets and follow the blank rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shopstar import jobs
from shopstar.plans import dashboards as D
from shopstar.plans.load import warehouse_from_frames
from shopstar.plans.measures import Derived, slice_measures


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return jobs.warehouse(spark, sf001)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_churn_rate_by_membership_matches_the_segment_chart(wh):
    got = {r["membership_status"]: r["churn_rate"]
           for r in slice_measures(wh, ["churn_rate"], by=["membership_status"]).collect()}
    expected = {r["membership_status"]: r["churn_rate"] for r in D.churn_rate_by_segment(wh).collect()}
    assert got.keys() == expected.keys() and all(_close(got[k], expected[k]) for k in got)


def test_kpi_cards_match_measures_without_grouping(wh):
    m = slice_measures(wh, ["churn_rate", "total_customers", "churned_customers", "churned_revenue"]).first()
    k = D.churn_kpi_cards(wh).first()
    assert _close(m["churn_rate"], k["churn_rate"])
    assert m["total_customers"] == k["total_customers"] and m["churned_customers"] == k["churned"]
    assert m["churned_revenue"] == k["churned_revenue"]


def test_control_rate_ignores_a_group_filter_and_lift_matches(wh):
    by_exp = {r["experiment_name"]: r for r in D.ab_lift_by_experiment(wh).collect()}
    sliced = slice_measures(wh, ["control_conversion_rate", "treatment_conversion_rate", "lift", "lift_pct"],
                            by=["experiment_name"], filters={"group_name": ["treatment"]}).collect()
    assert sliced
    for r in sliced:
        e = by_exp[r["experiment_name"]]
        assert _close(r["control_conversion_rate"], e["control_rate"])
        assert _close(r["treatment_conversion_rate"], e["treatment_rate"])
        assert _close(r["lift"], e["lift"]) and _close(r["lift_pct"], e["lift_pct"])


def test_intervals_match_the_dashboard(wh):
    expected = {(r["experiment_name"], r["group_name"]): r for r in D.ab_confidence_intervals(wh).collect()}
    for r in slice_measures(wh, ["conversion_rate", "ci_margin", "ci_lower", "ci_upper"],
                            by=["experiment_name", "group_name"]).collect():
        e = expected[(r["experiment_name"], r["group_name"])]
        for c in ["ci_margin", "ci_lower", "ci_upper"]:
            assert _close(r[c], e[c])


def test_dimension_filter_reaches_only_related_facts(wh):
    east = slice_measures(wh, ["total_customers"], filters={"region": ["East"]}).first()["total_customers"]
    counted = wh.fact_churn.join(wh.dim_customer.where("region = 'East'"), "customer_id").count()
    assert east == counted
    ranged = slice_measures(wh, ["sales_revenue"], filters={"full_date": (dt.date(2025, 1, 1), None)}).first()
    expected = wh.fact_sales.where("date_key >= 20250101").agg({"revenue": "sum"}).first()[0]
    assert ranged["sales_revenue"] == expected


def test_segment_without_churn_is_blank(spark):
    churn = spark.createDataFrame([("C1", False), ("C2", True)], "customer_id string, churn_flag boolean")
    cust = spark.createDataFrame([("C1", "Premium"), ("C2", "Standard")], "customer_id string, membership_status string")
    wh = warehouse_from_frames({"fact_churn": churn, "dim_customer": cust}, spark)
    got = {r["membership_status"]: r["churn_rate"]
           for r in slice_measures(wh, ["churn_rate"], by=["membership_status"]).collect()}
    assert got == {"Standard": 1.0}
    assert {r["membership_status"] for r in D.churn_rate_by_segment(wh).collect()} == {"Standard"}


@pytest.fixture(scope="module")
def small(spark):
    churn = spark.createDataFrame([("C1", False), ("C2", True), ("C3", True), ("C4", False), ("C5", False)], "customer_id string, churn_flag boolean")
    # Made-up test users: control converts one of two, treatment two of three.
    ab = spark.createDataFrame([(1, "C1", "control", True), (2, "C2", "control", False), (3, "C3", "treatment", True), (4, "C4", "treatment", True), (5, "C5", "treatment", False)],
                               "ab_test_id long, user_id string, group_name string, converted boolean")
    return warehouse_from_frames({"fact_churn": churn, "fact_ab_test": ab}, spark)


def test_churn_measures_replace_a_filter_on_the_flag(small):
    r = slice_measures(small, ["churned_customers", "active_customers", "total_customers", "churn_rate"], filters={"churn_flag": [False]}).first()
    assert tuple(r) == (2, 3, 3, 2 / 3)


def test_conversions_replace_a_filter_on_converted(small):
    r = slice_measures(small, ["conversions", "test_users", "conversion_rate"], filters={"fact_ab_test.converted": [False]}).first()
    assert tuple(r) == (3, 2, 1.5)


def test_grouping_by_an_overridden_attribute_repeats_the_value(small):
    got = slice_measures(small, ["control_conversion_rate", "lift"], by=["fact_ab_test.group_name"]).collect()
    assert [(r["group_name"], r["control_conversion_rate"]) for r in got] == [("control", 0.5), ("treatment", 0.5)]
    assert all(_close(r["lift"], 2 / 3 - 0.5) for r in got)


def test_a_measure_of_the_callers_own(small):
    stayed = Derived("stay_rate", ("active_customers", "total_customers"), lambda m: m("active_customers") / m("total_customers"))
    assert slice_measures(small, [stayed]).first()["stay_rate"] == 0.6


@pytest.fixture(scope="module")
def sliced(spark):
    # A made-up star: two regions, churn in January and February, two experiments.
    days = spark.createDataFrame([(20250110, dt.date(2025, 1, 10)), (20250210, dt.date(2025, 2, 10))], "date_key int, full_date date")
    customers = spark.createDataFrame([("C1", "East", "Premium"), ("C2", "East", "Premium"), ("C3", "West", "Standard"), ("C4", "East", "Standard")],
                                      "customer_id string, region string, membership_status string")
    churn = spark.createDataFrame([("C1", True, 20250110, dt.date(2025, 1, 10)), ("C2", True, 20250210, dt.date(2025, 2, 10)), ("C3", True, 20250110, dt.date(2025, 1, 10)), ("C4", False, None, None)],
                                  "customer_id string, churn_flag boolean, date_key int, churn_date date")
    sales = spark.createDataFrame([(1, "C1", 20250110, 202501, 10), (2, "C1", 20250210, 202502, 5), (3, "C3", 20250110, 202501, 7), (4, "C4", 20250110, 202501, 3)],
                                  "sale_id long, customer_id string, date_key int, sale_month int, revenue int").withColumn("revenue", F.col("revenue").cast("decimal(12,2)"))
    experiments = spark.createDataFrame([(1, "exp_a"), (2, "exp_b")], "experiment_id int, experiment_name string")
    ab = spark.createDataFrame([(1, "C1", 1, "control", True, 20250110), (2, "C2", 1, "treatment", True, 20250210), (3, "C4", 1, "treatment", False, None), (4, "C3", 2, "control", True, 20250110)],
                               "ab_test_id long, user_id string, experiment_id int, group_name string, converted boolean, date_key int")
    return warehouse_from_frames({"dim_date": days, "dim_customer": customers, "fact_churn": churn, "fact_sales": sales, "dim_experiment": experiments, "fact_ab_test": ab}, spark)


JANUARY = {"full_date": (dt.date(2025, 1, 1), dt.date(2025, 1, 31))}


def test_kpi_cards_under_slicers(sliced):
    assert tuple(D.churn_kpi_cards(sliced, filters={"region": ["East"]}).first()) == (2 / 3, 3, 2, 15)
    assert tuple(D.churn_kpi_cards(sliced, filters={"region": ["East"], **JANUARY}).first()) == (1.0, 1, 1, 10)


def test_churned_revenue_by_region(sliced):
    assert [tuple(r) for r in slice_measures(sliced, ["churned_revenue", "sales_revenue"], by=["region"]).collect()] == [("East", 15, 18), ("West", 7, 7)]


def test_churn_datasets_under_slicers(sliced):
    east = {"region": ["East"]}
    # The share is of all customers in the region, those outside the dates included.
    assert [tuple(r) for r in D.churn_rate_by_month(sliced, filters=east | JANUARY).collect()] == [("2025-01", 1, 1, 1.0, 1 / 3)]
    assert [tuple(r) for r in D.churn_rate_by_segment(sliced, filters=east).collect()] == [("Premium", 1.0)]
    assert [r["region"] for r in D.segment_profile(sliced, filters=east).collect()] == ["East"]
    assert {r["region"] for r in D.churn_driver_scatter(sliced, filters=east).collect()} == {"East"}
    assert D.churn_decomposition(sliced, filters=east).where("level = 0").first()["customers"] == 3
    assert {r["value"] for r in D.churn_key_influencers(sliced, filters=east).where("factor = 'region'").collect()} == {"East"}
    assert [(r["full_date"], r["customers"]) for r in D.churn_by_churn_date(sliced, filters=JANUARY).collect()] == [(dt.date(2025, 1, 10), 2)]


def test_experiment_datasets_for_one_experiment(sliced):
    one = {"experiment_name": ["exp_a"]}
    assert [tuple(r) for r in D.ab_matrix(sliced, filters=one).collect()] == [("exp_a", 1.0, 0.5)]
    assert D.ab_lift_by_experiment(sliced, filters=one | {"group_name": ["treatment"]}).first()["lift"] == -0.5
    assert {r["group_name"]: r["n"] for r in D.ab_confidence_intervals(sliced, filters=one).collect()} == {"control": 1, "treatment": 2}
    trend = D.ab_conversion_trend(sliced, filters=one | {"full_date": (dt.date(2025, 2, 1), None)}).collect()
    assert [(r["group_name"], r["conversions"], r["share_of_group"]) for r in trend] == [("treatment", 1, 0.5)]


def test_datasets_refuse_filters_that_their_counts_replace(sliced):
    with pytest.raises(ValueError, match="slice_measures"):
        D.churn_kpi_cards(sliced, filters={"churn_flag": [True]})
