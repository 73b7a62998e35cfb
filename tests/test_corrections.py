"""Deliveries as CSV files, repaired and withdrawn deliveries, customer history, baskets and the churn overview, on small made-up deliveries."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstar import jobs
from shopstar.plans import baskets
from shopstar.plans.corrections import repair_rejected_deliveries, repaired_feeds, resent_deliveries, withdraw_resent_deliveries
from shopstar.plans.dashboards import churn_kpi_cards, churn_overview_page
from shopstar.plans.history import customer_history
from shopstar.plans.insights import ab_lift_resampled
from shopstar.plans.load import load_deliveries, load_log
from shopstar.schemas import staging_columns
from shopstar.sources.feeds import read_delivery_files, read_feeds, write_delivery_files
from shopstar.sources.store import WarehouseStore

from tests.builders import at, feeds


def star(wh) -> dict:
    """The eight tables without the ids of fact rows."""
    out = {t: Counter(tuple(r) for r in wh.table(t).collect()) for t in ("dim_customer", "dim_product", "dim_date", "dim_channel", "dim_experiment", "fact_churn")}
    return out | {t: Counter(tuple(r) for r in wh.table(t).drop(i).collect()) for t, i in (("fact_sales", "sale_id"), ("fact_ab_test", "ab_test_id"))}


def test_csv_files_keep_every_text(spark, scratch_dir):
    names = ["a, b", 'say "hi"', '"', "two\nlines", "cr\r\nlf", "\rx", "  outer  ", "NA", "null", "É&Co", "back\\slash", "a\\", "'", "#x", ""]
    one = {"batch_id": 1, "loaded_at": at(0)}
    made = feeds(spark, sales=[{**one, "order_id": str(i), "product_name": n, "channel": None if i % 2 else n} for i, n in enumerate(names)],
                 churn=[{"batch_id": 2, "loaded_at": at(1)}], ab=[{**one, "group": "x,y"}])
    deliveries = write_delivery_files(made, f"{scratch_dir}/files")
    assert sorted(os.listdir(f"{scratch_dir}/files/batch_id=2")) == [f for f in sorted(os.listdir(f"{scratch_dir}/files/batch_id=1"))]
    with open(f"{scratch_dir}/files/batch_id=2/ab_test_raw.csv") as f:
        assert f.read() == "user_id,experiment_name,group,converted,conversion_date,revenue,page_views,time_on_site_secs\n"
    back = read_delivery_files(spark, f"{scratch_dir}/files", deliveries)
    for feed, df in made.items():
        text = lambda x: Counter(tuple(v or "" if isinstance(v, str) or v is None else v for v in r) for r in x.select(*staging_columns(feed), "batch_id", "loaded_at").collect())
        assert text(back.get(feed)) == text(df)


def test_a_star_loaded_from_csv_files_is_the_same(spark, sf001, scratch_dir):
    deliveries = write_delivery_files(read_feeds(spark, sf001), f"{scratch_dir}/files")
    loaded = load_deliveries(spark, read_delivery_files(spark, f"{scratch_dir}/files", deliveries), f"{scratch_dir}/warehouse")
    whole = jobs.warehouse(spark, sf001)
    assert star(loaded) == star(whole) and sorted(load_log(loaded).collect()) == sorted(load_log(whole).collect())


def test_repair_follows_rows_that_break_a_rule_later(spark, scratch_dir):
    bad, good = {"batch_id": 1, "loaded_at": at(0)}, {"batch_id": 2, "loaded_at": at(1)}
    made = feeds(spark, sales=[{**bad, "customer_id": "C1", "quantity": "0", "revenue": "-1"}, {**bad, "customer_id": "C2", "revenue": "7.50"}, {**good, "customer_id": "C9"}],
                 # C1 has no order date, and its only sale goes first.
                 churn=[{**bad, "customer_id": "C1", "last_order_date": ""}, {**bad, "customer_id": "C2", "last_order_date": ""}, {**good, "customer_id": "C9"}],
                 ab=[{**bad, "user_id": "C1"}, {**bad, "user_id": "C2"}, {"batch_id": 3, "loaded_at": at(2), "group": "other"}])
    _, removed = repaired_feeds(made, f"{scratch_dir}/rows")
    assert {(r.feed, r.batch_id, r["pass"], tuple(r.rules)) for r in removed.collect()} == {
        ("sales", 1, 1, ("out_of_range",)), ("ab_test", 3, 1, ("bad_value",)), ("churn", 1, 2, ("no_first_seen",))}
    wh = load_deliveries(spark, made, f"{scratch_dir}/first")
    found = repair_rejected_deliveries(made, wh, f"{scratch_dir}/second")
    assert {tuple(r) for r in found.collect()} == {(1, 2, 1, 1, Decimal("7.50")), (3, 1, 0, 0, Decimal(0))}
    repaired = WarehouseStore(spark, f"{scratch_dir}/second/warehouse").open()
    assert {r.customer_id for r in repaired.dim_customer.collect()} == {"C2", "C9"}


def test_withdrawing_a_second_delivery_restores_what_it_overwrote(spark, scratch_dir):
    def delivery(i: int, **churn) -> dict:
        one = {"batch_id": i, "loaded_at": at(i)}
        return {"sales": [{**one, "order_id": None}, {**one, "order_id": ""}, {**one, "order_date": "2024-02-03"}], "churn": [{**one, **churn}], "ab": [one]}

    sent = [delivery(1), delivery(2, region="West", churn_flag="1"), delivery(3), delivery(4, region="South")]
    # Batch 3 repeats batch 1 and puts the customer's old region back; batch 5 differs from batch 1 by a repeated row.
    more = delivery(5)
    more["sales"].append(more["sales"][0])
    together = lambda ds: feeds(spark, **{f: [r for d in ds for r in d[f]] for f in ("sales", "churn", "ab")})
    for n, (deliveries, left) in enumerate([(sent[:3], sent[:2]), ([*sent, more], [*sent[:2], sent[3], more])]):
        made = together(deliveries)
        wh = load_deliveries(spark, made, f"{scratch_dir}/{n}/all")
        assert [tuple(r) for r in resent_deliveries(made, wh.load_log.select("batch_id", "loaded_at")).collect()] == [(3, 1)]
        found = {(r.batch_id, r.year_month, r.original_batch_id, r.sales_removed) for r in withdraw_resent_deliveries(made, wh, f"{scratch_dir}/{n}/copy").collect()}
        assert {f[:1] + f[2:3] for f in found} == {(3, 1)} and sum(f[3] for f in found) == 3
        after = WarehouseStore(spark, f"{scratch_dir}/{n}/copy/warehouse")
        assert after.latest()[0] == 2 and star(after.open()) == star(load_deliveries(spark, together(left), f"{scratch_dir}/{n}/left"))


def test_withdrawn_deliveries_of_a_larger_load(spark, sf001, scratch_dir):
    made, wh = read_feeds(spark, sf001), jobs.warehouse(spark, sf001)
    found = withdraw_resent_deliveries(made, wh, f"{scratch_dir}/copy").collect()
    resent = {r.batch_id for r in found}
    assert resent
    wanted = load_deliveries(spark, made.where(~F.col("batch_id").isin(*resent)), f"{scratch_dir}/left")
    assert star(WarehouseStore(spark, f"{scratch_dir}/copy/warehouse").open()) == star(wanted)


def test_history_counts_a_return_as_a_new_version(spark, scratch_dir):
    rows = [("North", "0"), ("North", "0"), ("North", "1"), ("North", "0")]
    churn = [{"batch_id": i, "loaded_at": at(i), "region": r, "churn_flag": c} for i, (r, c) in enumerate(rows, 2)]
    made = feeds(spark, sales=[{"batch_id": i, "loaded_at": at(i), "region": "East"} for i in (1, 5)], churn=churn, ab=[])
    history = customer_history(made, load_deliveries(spark, made, scratch_dir)).orderBy("version").collect()
    assert [(r.version, r.region, r.income_band == "Unknown", r.is_churned, r.valid_from) for r in history] == [
        (1, "East", True, False, at(1)), (2, "North", False, False, at(2)), (3, "North", False, True, at(4)), (4, "North", False, False, at(5))]
    assert [r.valid_to for r in history] == [at(2), at(4), at(5), None]


@pytest.mark.parametrize("group", [200, 2])
def test_pairs_of_products(spark, scratch_dir, monkeypatch, group):
    monkeypatch.setattr(baskets, "GROUP", group)
    bought = {"C1": range(12), "C2": [1, 2, 3], "C3": [2, 3], "C4": [11], "GUEST": [4, 5]}
    sales = [{"batch_id": 1, "loaded_at": at(0), "customer_id": c, "product_id": f"P{p}"} for c, ps in bought.items() for p in [*ps, *list(ps)[:1]]]
    wh = load_deliveries(spark, feeds(spark, sales=sales, churn=[], ab=[]), scratch_dir)
    sets = {c: {f"P{p}" for p in ps} for c, ps in bought.items() if c != "GUEST"}
    own = Counter(p for s in sets.values() for p in s)
    pairs = Counter(pair for s in sets.values() for pair in combinations(sorted(s), 2))
    for share in (0.001, 0.5):
        found = {(r.product_a, r.product_b): (r.customers, round(r.lift, 9)) for r in baskets.products_bought_together(wh, share).collect()}
        assert found == {p: (n, round(n * 4 / (own[p[0]] * own[p[1]]), 9)) for p, n in pairs.items() if n >= share * 4}


@pytest.mark.parametrize("filters", [None, {"region": ["East"]}, {"region": ["Nowhere"]}])
def test_overview_cards_are_the_kpi_cards(spark, sf001, filters):
    wh = jobs.warehouse(spark, sf001)
    page = churn_overview_page(wh, filters).collect()
    (cards,), one = [r for r in page if r.visual == "cards"], churn_kpi_cards(wh, filters).first()
    assert (cards.customers or 0, cards.churned or 0, cards.churn_rate, cards.churned_revenue) == (one.total_customers, one.churned, one.churn_rate, one.churned_revenue)
    for visual in ("region", "membership"):
        assert sum(r.customers or 0 for r in page if r.visual == visual) == (cards.customers or 0)


def test_resampled_interval_matches_drawing_users(spark, scratch_dir):
    rng = np.random.default_rng(3)
    # Users enrol one to four times, so that conversions cluster.
    users = {(g, f"{g[0]}{i}"): rng.random(rng.integers(1, 5)) < p for g, p in (("control", 0.2), ("treatment", 0.4)) for i in range(150)}
    one = {"batch_id": 1, "loaded_at": at(0)}
    ab = [{**one, "user_id": u, "group": g, "converted": str(int(c))} for (g, u), rows in users.items() for c in rows]
    wh = load_deliveries(spark, feeds(spark, sales=[{**one, "customer_id": u} for _, u in users], churn=[], ab=[*ab, {**one, "experiment_name": "one group", "user_id": "c0"}]), scratch_dir)
    (found,) = ab_lift_resampled(wh).collect()
    value = {g: np.array([rows.sum() for (h, _), rows in users.items() if h == g]) for g in ("control", "treatment")}
    drawn = [value["treatment"][rng.integers(150, size=150)].mean() - value["control"][rng.integers(150, size=150)].mean() for _ in range(20_000)]
    low, high = np.quantile(drawn, [0.025, 0.975])
    assert (found.control_users, found.treatment_users) == (150, 150) and found.lift == pytest.approx(value["treatment"].mean() - value["control"].mean())
    assert abs(found.lift_low - low) < (high - low) / 20 and abs(found.lift_high - high) < (high - low) / 20
    assert ab_lift_resampled(wh).collect() == [found]


def test_only_deliveries_that_may_be_resent_are_moved_to_compare_them(spark):
    d1, d2, d3 = ({"batch_id": b, "loaded_at": at(b)} for b in (1, 2, 3))
    fd = feeds(spark, sales=[d1, d2, {**d3, "quantity": "2"}], churn=[d1, d2, d3], ab=[d1, d2, d3])
    stamps = fd.sales.select("batch_id", "loaded_at")
    found = resent_deliveries(fd, stamps)
    assert [tuple(r) for r in found.collect()] == [(2, 1)]
    assert "hashpartitioning(from" not in found._jdf.queryExecution().executedPlan().toString()
