"""Plan shape: built-in expressions only, no Cartesian products, pruned fact scans, distributed ranks."""

from __future__ import annotations

import contextlib
import io

import pytest

from shopstar import jobs

STAR_JOBS = [
    "monthly_revenue_by_channel", "churn_by_membership", "top_products", "ab_conversion", "revenue_by_channel",
    "churn_by_region", "monthly_revenue_trend", "dq_report", "churn_kpi_cards", "churn_decomposition",
    "churn_key_influencers", "ab_lift_by_experiment", "ab_conversion_trend", "customer_360", "cohort_retention",
    "monthly_active_customers", "churned_revenue_by_month", "rfm_segments", "slice_measures",
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", STAR_JOBS)
def test_no_python_udf_and_no_cartesian_product(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_fact_scan_reads_only_the_columns_a_report_needs(spark, sf001):
    plan = plan_of(jobs.monthly_revenue_trend(spark, sf001))
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "revenue" in line]
    assert read_schemas
    for line in read_schemas:
        assert "customer_id" not in line and "product_id" not in line


def test_load_validation_plan_has_no_python(spark, sf001):
    from shopstar.operators.validate import feeds_with_rules, violations

    plan = plan_of(violations(feeds_with_rules(jobs.feeds(spark, sf001))))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_customers_are_scored_in_place(spark, sf001):
    plan = plan_of(jobs.rfm_segments(spark, sf001))
    assert not any(step in plan for step in ("Exchange", "Sort", "Window", "Join"))


def test_date_range_prunes_sale_month_partitions(spark, sf001):
    from shopstar.plans.measures import slice_measures

    wh = jobs.warehouse(spark, sf001)
    plan = plan_of(slice_measures(wh, ["sales_revenue"], filters={"full_date": ("2025-03-01", "2025-05-31")}))
    assert "PartitionFilters: [isnotnull(sale_month" in plan and "202503" in plan


def test_load_steps_use_hash_or_sort_joins(spark, sf001, scratch_dir):
    import os

    from shopstar.plans import load as L
    from shopstar.sources.store import WarehouseStore

    store = WarehouseStore(spark, os.path.join(scratch_dir, "wh"))
    checked = L.check_feeds(spark, store, jobs.feeds(spark, sf001), "run-plan")
    plan = L.plan_deliveries(checked, checked=True)
    status = spark.createDataFrame([(r["batch_id"], r["loaded_at"], r["seq"]) for r in plan if r["accepted"]],
                                   "batch_id bigint, loaded_at timestamp_ntz, seq int")
    typed = L._typed_accepted(checked.only_batches(status), status)
    state = L.empty_warehouse(spark)
    scd = L.sales_by_customer_delivery(typed.sales)
    changes = L.customer_changes(typed.churn, scd)
    known = L.known_customers(state.stored("dim_customer"), changes)
    dims = L.build_dim_experiment(state.stored("dim_experiment"), typed.ab_test)
    for df in [changes, L.build_dim_customer(state.stored("dim_customer"), changes),
               L.new_fact_ab_test(typed.ab_test, known, dims), L.build_dim_product(state.stored("dim_product"),
                                                                                  typed.sales)]:
        text = plan_of(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in text


def test_deliveries_are_chosen_without_moving_their_rows(spark, sf001, scratch_dir):
    import os

    from shopstar.plans import load as L
    from shopstar.sources.store import WarehouseStore

    checked = L.check_feeds(spark, WarehouseStore(spark, os.path.join(scratch_dir, "wh")), jobs.feeds(spark, sf001), "run-plan")
    status = spark.createDataFrame([(r["batch_id"], r["loaded_at"], r["seq"]) for r in L.plan_deliveries(checked, checked=True)],
                                   "batch_id bigint, loaded_at timestamp_ntz, seq int")
    for df in (L._typed_accepted(checked, status).sales, checked.only_batches(status).sales, checked.only_batches(status, "left_anti").sales):
        assert "hashpartitioning" not in plan_of(df)


def test_products_are_reduced_without_sorting_sales(spark):
    from shopstar.plans import load as L

    sale = "seq int, loaded_at timestamp_ntz, product_id string, order_date date, category string, product_name string"
    rows = spark.sql("""SELECT * FROM VALUES
        (2, TIMESTAMP_NTZ'2024-02-08 05:00:00', 'P1', DATE'2023-01-01', 'A', 'early, but in a later delivery'),
        (1, TIMESTAMP_NTZ'2024-02-01 05:00:00', 'P1', DATE'2024-01-02', 'A', 'later day'),
        (1, TIMESTAMP_NTZ'2024-02-01 05:00:00', 'P1', DATE'2024-01-01', 'C', 'first day, larger category'),
        (1, TIMESTAMP_NTZ'2024-02-01 05:00:00', 'P1', DATE'2024-01-01', 'B', 'kept'),
        (2, TIMESTAMP_NTZ'2024-02-08 05:00:00', 'P1', DATE'2024-02-01', 'B', 'kept')
        AS t(seq, loaded_at, product_id, order_date, category, product_name)""").to(spark.createDataFrame([], sale).schema)
    current = L.empty_warehouse(spark).stored("dim_product")
    built = L.build_dim_product(current, rows)
    assert [(r["category"], r["product_name"], r["created_at"].day) for r in built.collect()] == [("B", "kept", 1)]
    # The reduction next to the source rows works by hashing.
    assert built._jdf.queryExecution().executedPlan().toString().split("SortAggregate")[-1].count("HashAggregate") == 2


def test_checks_of_sales_are_small_enough_to_be_compiled(spark, sf001, capsys):
    import re

    from shopstar.operators.conform import typed
    from shopstar.operators.validate import with_rules

    typed("sales", with_rules("sales", jobs.feeds(spark, sf001).sales), keep=("violating",)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM leaves methods above 8000 bytes to its interpreter.
    assert sizes and max(sizes) < 8000


def test_repeated_rows_are_counted_by_digest(spark):
    from shopstar.plans.profiling import repeated_feed_rows
    from tests.builders import at, feeds

    d = {"batch_id": 1, "loaded_at": at(0)}
    fd = feeds(spark, sales=[d, d, d, {**d, "channel": None}, {**d, "channel": ""}, {**d, "channel": "-"},
                             {**d, "category": "Book", "product_name": "sAtlas"}], churn=[d], ab=[d])
    found = repeated_feed_rows(fd)
    assert [tuple(r) for r in found.collect()] == [("sales", 1, 1, 2)]
    assert "hashpartitioning(batch_id" in plan_of(found) and "customer_id" not in plan_of(found).split("hashpartitioning(batch_id", 1)[1].split(")")[0]


def test_first_sales_are_found_without_sorting_sales(spark):
    from shopstar.plans import load as L

    rows = spark.sql("""SELECT * FROM VALUES
        (2, TIMESTAMP_NTZ'2024-02-08 05:00:00', 'C1', DATE'2023-01-01', 'early, but in a later delivery'),
        (1, TIMESTAMP_NTZ'2024-02-01 05:00:00', 'C1', DATE'2024-01-03', 'A'),
        (1, TIMESTAMP_NTZ'2024-02-01 05:00:00', 'C1', DATE'2024-01-01', 'C'),
        (1, TIMESTAMP_NTZ'2024-02-01 05:00:00', 'C1', DATE'2024-01-01', 'B')
        AS t(seq, loaded_at, customer_id, order_date, region)""")
    reduced = L.sales_by_customer_delivery(rows)
    assert "SortAggregate" not in plan_of(reduced)
    fs = L.first_sales(reduced).first()["fs"]
    assert (fs.seq, fs.loaded_at.day, str(fs.min_date), str(fs.max_date), fs.first_region) == (1, 1, "2024-01-01", "2024-01-03", "B")


def test_churn_rows_meet_their_sales_in_all_partitions(spark, sf001):
    from shopstar.operators.validate import feeds_with_rules

    # Merged partitions would grow with the feeds until their sorts no longer fit into memory.
    churn = feeds_with_rules(jobs.feeds(spark, sf001)).churn
    assert "REPARTITION_BY_NUM" in plan_of(churn)


def test_cohorts_hold_each_customer_and_month_once(spark, sf001):
    # Customers are not gathered a second time to tell them apart.
    plan = plan_of(jobs.cohort_retention(spark, sf001)).replace(" ", "")
    assert "hashpartitioning(cohort" in plan and not any(
        "customer_id" in part.split(")")[0] for part in plan.split("hashpartitioning(cohort")[1:])
