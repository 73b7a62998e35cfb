"""The grouped Spark load must equal a literal one-delivery-at-a-time load."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shopstar import jobs
from shopstar.plans.load import load_deliveries
from shopstar.sources.feeds import read_feeds

from tests.sequential_load import load as sequential_load


def _rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def _expected(data_dir: str) -> dict:
    return sequential_load(_rows(f"{data_dir}/sales_raw.parquet"), _rows(f"{data_dir}/churn_raw.parquet"),
                           _rows(f"{data_dir}/ab_test_raw.parquet"))


def _check(spark, data_dir: str, root: str, **kw) -> None:
    exp = _expected(data_dir)
    wh = load_deliveries(spark, read_feeds(spark, data_dir), root, **kw)

    log = {r["batch_id"]: r.asDict() for r in wh.load_log.collect()}
    assert len(log) == len(exp["log"])
    for e in exp["log"]:
        got = log[e["batch_id"]]
        for k, v in e.items():
            assert got[k] == v, (e["batch_id"], k, got[k], v)

    assert {r["channel_name"]: r["channel_id"] for r in wh.dim_channel.collect()} == exp["channels"]
    assert {r["experiment_name"]: r["experiment_id"] for r in wh.dim_experiment.collect()} == exp["experiments"]
    assert {r["product_id"]: (r["category"], r["product_name"], r["created_at"])
            for r in wh.dim_product.collect()} == exp["products"]

    cust = {r["customer_id"]: r.asDict() for r in wh.dim_customer.collect()}
    assert set(cust) == set(exp["customers"])
    for c, e in exp["customers"].items():
        for k, v in e.items():
            assert cust[c][k] == v, (c, k, cust[c][k], v)

    churn = {r["customer_id"]: r.asDict() for r in wh.fact_churn.collect()}
    assert set(churn) == set(exp["fact_churn"])
    for c, e in exp["fact_churn"].items():
        for k, v in e.items():
            assert churn[c][k] == v, (c, k, churn[c][k], v)

    sales = wh.fact_sales.collect()
    assert len({r["sale_id"] for r in sales}) == len(sales)
    assert all(r["sale_id"] > 0 for r in sales)
    got = Counter((r["customer_id"], r["product_id"], r["date_key"], r["channel_id"], r["quantity"], r["revenue"],
                   r["cogs"], r["gross_profit"]) for r in sales)
    assert got == Counter(exp["fact_sales"])

    ab = wh.fact_ab_test.collect()
    assert len({r["ab_test_id"] for r in ab}) == len(ab)
    got = Counter((r["user_id"], r["experiment_id"], r["group_name"], r["converted"], r["date_key"], r["revenue"])
                  for r in ab)
    assert got == Counter(exp["fact_ab_test"])

    v = jobs.PR.validate_deliveries(read_feeds(spark, data_dir)).collect()
    assert {(r["batch_id"], r["feed"], r["rule"]): r["rows"] for r in v} == exp["violations"]


def test_smallest_scale(spark, sf001, scratch_dir):
    _check(spark, sf001, os.path.join(scratch_dir, "wh"))


def test_odd_rows(spark, odd_dir, scratch_dir):
    _check(spark, odd_dir, os.path.join(scratch_dir, "wh"))


def test_one_delivery_per_commit(spark, sf001, scratch_dir):
    _check(spark, sf001, os.path.join(scratch_dir, "wh"), deliveries_per_commit=1)


@pytest.mark.slow
def test_hundredth_scale(spark, sf01, scratch_dir):
    _check(spark, sf01, os.path.join(scratch_dir, "wh"))
