"""Incremental loads, restarts and re-loads keep the delivery-by-delivery semantics."""

from __future__ import annotations

import os
import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from shopstar.plans.load import load_csv_delivery, load_deliveries, load_log, write_uncommitted
from shopstar.schemas import AB_COLUMNS, CHURN_COLUMNS, FEEDS, SALES_COLUMNS
from shopstar.sources.feeds import Feeds, read_feeds
from shopstar.sources.store import WRITERS, WarehouseStore, moved_into_place

from tests.builders import AB, CHURN, SALE, at, feeds


def _state(wh):
    out = {}
    for t in ["dim_customer", "dim_product", "dim_channel", "dim_experiment", "fact_churn"]:
        out[t] = sorted(tuple(r) for r in wh.table(t).collect())
    for t, id_col in [("fact_sales", "sale_id"), ("fact_ab_test", "ab_test_id")]:
        out[t] = Counter(tuple(r) for r in wh.table(t).drop(id_col).collect())
    out["log"] = sorted(tuple(r) for r in load_log(wh).collect())
    return out


def test_second_delivery_updates_customers_but_not_first_seen(spark, scratch_dir):
    d1 = {"batch_id": 1, "loaded_at": at(0)}
    d2 = {"batch_id": 2, "loaded_at": at(7)}
    fd = feeds(
        spark,
        sales=[{**d1, "customer_id": "C1", "order_date": "2024-01-05"},
               {**d1, "customer_id": "S1", "order_date": "2024-01-09", "region": "West"},
               {**d1, "customer_id": "S1", "order_date": "2024-01-03", "region": "South"},
               {**d1, "customer_id": "S1", "order_date": "2024-01-03", "region": "East"},
               {**d1, "product_id": "P2", "product_name": "Zeta", "customer_id": "C1"},
               {**d2, "product_id": "P2", "product_name": "ZETA", "customer_id": "S1", "channel": "kiosk"},
               {**d2, "customer_id": "S1", "channel": ""}],
        churn=[{**d1, "customer_id": "C1", "region": "North"},
               {**d2, "customer_id": "C1", "region": "East", "churn_flag": "1", "churn_date": "2024-03-01",
                "membership_status": "Premium"}],
        ab=[{**d1, "user_id": "C1"}, {**d1, "user_id": "X1"}, {**d2, "user_id": "S1", "revenue": ""}])
    wh = load_deliveries(spark, fd, os.path.join(scratch_dir, "wh"))
    cust = {r["customer_id"]: r for r in wh.dim_customer.collect()}
    assert cust["C1"]["region"] == "East" and cust["C1"]["membership_status"] == "Premium"
    assert cust["C1"]["is_churned"] and cust["C1"]["created_at"] == at(0) and cust["C1"]["updated_at"] == at(7)
    assert str(cust["C1"]["first_seen_date"]) == "2024-01-05"
    assert cust["C1"]["last_purchase_date"] is None           # no sale of C1 in the second delivery
    assert cust["S1"]["region"] == "East"                     # earliest sale, then the smallest region
    assert cust["S1"]["income_band"] == "Unknown" and cust["S1"]["membership_status"] == "Standard"
    assert {r["product_id"]: r["product_name"] for r in wh.dim_product.collect()}["P2"] == "Zeta"
    assert {r["channel_name"]: r["channel_id"] for r in wh.dim_channel.collect()}["kiosk"] == 4
    ab = wh.fact_ab_test.collect()
    assert sorted(r["user_id"] for r in ab) == ["C1", "S1"]  # the unknown user is dropped
    assert all(r["revenue"] is not None for r in ab)
    log = {r["batch_id"]: (r["sales_added"], r["ab_added"]) for r in wh.load_log.collect()}
    assert log == {1: (5, 1), 2: (1, 1)}                      # the blank-channel sale is dropped


def test_duplicate_churn_customer_rejects_the_delivery_and_changes_nothing(spark, scratch_dir):
    d1 = {"batch_id": 1, "loaded_at": at(0)}
    d2 = {"batch_id": 2, "loaded_at": at(7)}
    fd = feeds(spark, sales=[d1, {**d2, "customer_id": "C5"}], churn=[d1, {**d2, "customer_id": "C5"},
                                                                       {**d2, "customer_id": "C5"}], ab=[d1])
    wh = load_deliveries(spark, fd, os.path.join(scratch_dir, "wh"))
    assert {r["batch_id"]: r["status"] for r in wh.load_log.collect()} == {1: "loaded", 2: "rejected"}
    assert [r["customer_id"] for r in wh.dim_customer.collect()] == ["C1"]


def test_restart_after_a_stop_ends_like_an_uninterrupted_load(spark, sf001, scratch_dir):
    fd = read_feeds(spark, sf001)
    straight = load_deliveries(spark, fd, os.path.join(scratch_dir, "straight"))
    root = os.path.join(scratch_dir, "stopped")
    load_deliveries(spark, fd, root, deliveries_per_commit=3, max_commits=1)
    write_uncommitted(spark, fd, root)
    resumed = load_deliveries(spark, fd, root)
    assert _state(resumed) == _state(straight)
    sales = resumed.fact_sales.select("sale_id")
    assert sales.distinct().count() == sales.count()


def test_reloading_a_delivery_appends_facts_again_and_keeps_dimension_sizes(spark, sf001, scratch_dir):
    fd = read_feeds(spark, sf001)
    root = os.path.join(scratch_dir, "wh")
    before = load_deliveries(spark, fd, root)
    last = before.load_log.where("status = 'loaded'").orderBy(F.desc("loaded_at")).first()
    counts = {t: before.table(t).count() for t in before.tables}
    after = load_deliveries(spark, fd.where(F.col("batch_id") == last["batch_id"]), root, reapply=True)
    assert after.fact_sales.count() == counts["fact_sales"] + last["sales_added"]
    assert after.fact_ab_test.count() == counts["fact_ab_test"] + last["ab_added"]
    for t in ["dim_customer", "dim_product", "dim_channel", "dim_experiment", "dim_date", "fact_churn"]:
        assert after.table(t).count() == counts[t]
    ids = after.fact_sales.select("sale_id")
    assert ids.distinct().count() == ids.count()


def test_half_written_files_are_never_read(spark, sf001, scratch_dir):
    fd = read_feeds(spark, sf001)
    root = os.path.join(scratch_dir, "wh")
    load_deliveries(spark, fd, root, deliveries_per_commit=2, max_commits=1)
    committed = WarehouseStore(spark, root).open()
    n = committed.fact_sales.count()
    write_uncommitted(spark, fd, root)
    assert WarehouseStore(spark, root).open().fact_sales.count() == n


def test_append_table_commits_rows_atomically(spark, scratch_dir):
    from shopstar.plans.load import create_warehouse

    root = os.path.join(scratch_dir, "wh")
    create_warehouse(spark, root)
    store = WarehouseStore(spark, root)
    rows = spark.createDataFrame([(1, "C1", "P1", 20240105, 1, 1, None, None, None, 7, 202401)],
                                 "sale_id bigint, customer_id string, product_id string, date_key int, "
                                 "channel_id int, quantity int, revenue decimal(12,2), cogs decimal(12,2), "
                                 "gross_profit decimal(12,2), batch_id bigint, sale_month int")
    v = store.append_table(rows, "fact_sales")
    wh = store.open()
    assert wh.version == v and wh.fact_sales.count() == 1 and wh.dim_date.count() == 4018


def test_a_version_commits_once(spark, scratch_dir):
    import pytest

    from shopstar.plans.load import create_warehouse
    from shopstar.sources.store import ConcurrentCommit

    root = os.path.join(scratch_dir, "wh")
    create_warehouse(spark, root)
    store = WarehouseStore(spark, root)
    version, live = store.latest()
    with pytest.raises(ConcurrentCommit):
        store.commit(version, live)
    assert store.latest() == (version, live)


def test_one_of_several_racing_commits_wins(spark, scratch_dir):
    """All writers have found the version free before any renames its folder."""
    staged = [f"{scratch_dir}/staged-{i}" for i in range(6)]
    for i, folder in enumerate(staged):
        spark.createDataFrame([(i,)], "writer int").coalesce(1).write.parquet(folder)
    ready = threading.Barrier(len(staged))

    def commit(folder: str) -> bool:
        ready.wait()
        return moved_into_place(spark, folder, f"{scratch_dir}/version=1")

    with ThreadPoolExecutor(len(staged)) as pool:
        won = list(pool.map(commit, staged))
    assert sum(won) == 1
    assert [r.writer for r in spark.read.parquet(f"{scratch_dir}/version=1").collect()] == [won.index(True)]


def test_ids_stay_unique_when_a_load_follows_appended_rows(spark, scratch_dir):
    from tests.builders import at, feeds

    root = os.path.join(scratch_dir, "wh")
    first = feeds(spark, sales=[{"batch_id": 1, "loaded_at": at(0)}])
    load_deliveries(spark, first, root)
    store = WarehouseStore(spark, root)
    store.append_table(store.open().stored("fact_sales").selectExpr("* except (sale_id)", "sale_id + 1 as sale_id"), "fact_sales")
    both = feeds(spark, sales=[{"batch_id": 1, "loaded_at": at(0)}, {"batch_id": 2, "loaded_at": at(1)}])
    ids = [r["sale_id"] for r in load_deliveries(spark, both, root).fact_sales.collect()]
    assert len(ids) == len(set(ids)) == 3


def test_a_missing_committed_folder_fails_the_read(spark, scratch_dir):
    import pytest
    from pyspark.errors import AnalysisException

    from shopstar.plans.load import create_warehouse

    store = WarehouseStore(spark, os.path.join(scratch_dir, "wh"))
    create_warehouse(spark, store.root)
    version, live = store.latest()
    store.commit(version + 1, {**live, "fact_churn": [store.path("fact_churn", "gone")]})
    with pytest.raises(AnalysisException):
        store.open()


def test_new_deliveries_reach_the_reports_of_the_same_folder(spark, scratch_dir):
    from shopstar import jobs
    from tests.builders import at, feeds

    def deliver(mode, batch):
        made = feeds(spark, sales=[{"batch_id": batch, "loaded_at": at(batch)}], churn=[{"batch_id": batch, "loaded_at": at(batch)}], ab=[{"batch_id": batch, "loaded_at": at(batch)}])
        for table, df in (("sales_raw", made.sales), ("churn_raw", made.churn), ("ab_test_raw", made.ab_test.withColumnRenamed("ab_group", "group"))):
            df.write.mode(mode).parquet(f"{scratch_dir}/{table}.parquet")

    deliver("errorifexists", 1)
    assert jobs.warehouse(spark, scratch_dir).fact_sales.count() == 1
    deliver("append", 2)
    wh = jobs.warehouse(spark, f"file://{scratch_dir}")
    assert wh.fact_sales.count() == 2 and wh.version == 2 and jobs.monthly_revenue_by_channel(spark, scratch_dir).first()["sales_count"] == 2


def test_csv_deliveries_load_one_after_another(spark, scratch_dir):
    # Made-up deliveries: the second brings a new sale of a known customer.
    root = os.path.join(scratch_dir, "wh")
    for n, order in enumerate(["1", "2"]):
        folder = os.path.join(scratch_dir, f"delivery{n}")
        os.makedirs(folder)
        for name, template, columns in [("sales_raw", SALE | {"order_id": order}, SALES_COLUMNS), ("churn_raw", CHURN, CHURN_COLUMNS), ("ab_test_raw", AB, AB_COLUMNS)]:
            with open(os.path.join(folder, f"{name}.csv"), "w") as fh:
                fh.write(",".join(columns) + "\n" + ",".join(template[c] for c in columns) + "\n")
        wh = load_csv_delivery(spark, folder, root)
        assert wh.fact_sales.count() == n + 1 and wh.fact_churn.count() == 1
    assert sorted(r["batch_id"] for r in wh.load_log.collect()) == [1, 2]
    assert load_csv_delivery(spark, folder, root, batch_id=2).fact_sales.count() == 2


def test_a_bounded_run_checks_only_the_deliveries_it_applies(spark, scratch_dir, monkeypatch):
    from shopstar.plans import load as L

    days = [{"batch_id": b, "loaded_at": at(10 - b)} for b in range(1, 5)]
    fd = feeds(spark, sales=days, churn=days, ab=days)
    checked, check = [], L.check_feeds
    monkeypatch.setattr(L, "check_feeds", lambda spark, store, some, run: (
        checked.append(sorted(r["batch_id"] for r in some.sales.select("batch_id").collect())), check(spark, store, some, run))[1])
    root = os.path.join(scratch_dir, "wh")
    load_deliveries(spark, fd, root, deliveries_per_commit=2, max_commits=1)
    write_uncommitted(spark, fd, root)
    wh = load_deliveries(spark, fd, root)
    assert checked == [[3, 4], [2], [1, 2]]
    assert wh.load_log.count() == 4


def test_the_load_moves_no_sales_to_write_them(spark, scratch_dir):
    one = {"batch_id": 1, "loaded_at": at(0)}
    # Each feed lies in two files, and both hold sales of both months.
    for half in (1, 2):
        sales = [{**one, "order_id": f"{half}{i}", "order_date": f"2024-0{1 + i % 2}-05"} for i in range(4)]
        for feed, df in feeds(spark, sales=sales).items():
            df.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{feed}")
    before = spark.conf.get(WRITERS)
    wh = load_deliveries(spark, Feeds(**{feed: spark.read.parquet(f"{scratch_dir}/{feed}") for feed in FEEDS}), f"{scratch_dir}/wh")
    assert spark.conf.get(WRITERS) == before
    stored = wh.stored("fact_sales")
    assert wh.fact_sales.select("sale_id").distinct().count() == 8
    # What was read from one file is written without the rest.
    files = [(r["sale_month"], r["count"]) for r in stored.groupBy("sale_month", F.input_file_name()).count().collect()]
    assert sorted(files) == [(202401, 2), (202401, 2), (202402, 2), (202402, 2)]
