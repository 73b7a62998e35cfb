"""Loading deliveries into the star, all or nothing per delivery.

Deliveries are applied in landing order (loaded_at, then batch_id). A delivery
with any violating row is rejected and changes nothing; later ones still load.

Applying deliveries one after another is a sequential definition, but the
outcome of a run of deliveries can be computed in one pass per table, because
every rule is "first delivery wins" or "last delivery wins" per key:

* a channel, experiment or product enters with the first accepted delivery that
  carries it (ids follow that delivery's order, then the name);
* a customer enters with the first delivery that carries it in churn or sales
  (churn first within a delivery) and its attributes come from the last churn
  row that updated it;
* fact_churn keeps each customer's last accepted churn row;
* sales and A/B rows are appended, an A/B row only when its user is a customer
  once its own delivery's customer updates are done.

So a load groups by key with min/max over (load order, ...) structs, merges the
result onto the committed state and writes new table versions, which become
visible together through one manifest commit. Nothing loops over rows or
deliveries on the driver, except that commits may be cut into groups of
deliveries (``deliveries_per_commit``) so a long backlog commits progress as it
goes; the driver only holds one row of metadata per delivery.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.functions import parse as P
from shopstar.operators.conform import typed
from shopstar.operators.merge import assign_ids, upsert
from shopstar.operators.validate import delivery_status, feeds_with_rules, with_rules
from shopstar.schemas import (
    CALENDAR_END,
    CALENDAR_START,
    LOAD_LOG_COLUMNS,
    SEED_CHANNELS,
    STAR_SCHEMAS,
    STAR_TABLES,
)
from shopstar.sources.feeds import Feeds, read_delivery_csv
from shopstar.sources.store import LOAD_LOG, Warehouse, WarehouseStore, empty_frame, files_kept_open, max_id_key, storage_schema

# Feed columns that no table of the star takes up.
NOT_LOADED = {
    "sales": ["order_id", "unit_price"],
    "churn": ["days_since_last_order"],
    "ab_test": ["page_views", "time_on_site_secs"],
}

log = logging.getLogger(__name__)


@contextmanager
def _step(name: str):
    start = time.monotonic()
    yield
    log.info("load step %s took %.2fs", name, time.monotonic() - start)


def together(*steps: Callable[[], object]) -> list:
    """Run steps that do not need each other at the same time, so that one uses the cores that another leaves idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(step)) for step in steps]
        return [step.result() for step in running]


# ---------------------------------------------------------------------------
# Calendar and seeds
# ---------------------------------------------------------------------------
def calendar(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """dim_date: one row per day from start to end inclusive.

    Month and day names are space-padded to 9 characters, as the warehouse stores
    them; week is the ISO week while year is the calendar year.
    """
    days = spark.sql(f"SELECT datediff(DATE'{end}', DATE'{start}') + 1 AS n").first()["n"]
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    base = spark.range(0, days).select(d.alias("full_date"))
    short = T.ShortType()
    return base.select(
        P.date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").cast(short).alias("year"),
        F.quarter("full_date").cast(short).alias("quarter"),
        F.month("full_date").cast(short).alias("month"),
        F.rpad(F.date_format("full_date", "MMMM"), 9, " ").alias("month_name"),
        F.weekofyear("full_date").cast(short).alias("week"),
        F.dayofmonth("full_date").cast(short).alias("day"),
        F.rpad(F.date_format("full_date", "EEEE"), 9, " ").alias("day_name"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
    )


def seed_channels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SEED_CHANNELS, STAR_SCHEMAS["dim_channel"])


def create_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Create an empty warehouse under root (calendar and seeded channels); an existing one is returned as is."""
    store = WarehouseStore(spark, root)
    version, live = store.latest()
    if version:
        return store.warehouse(version, live)
    live = _apply_group(spark, store, empty_warehouse(spark), {}, 1, None, [])
    return store.warehouse(1, live)


def empty_warehouse(spark: SparkSession) -> Warehouse:
    """The state before the first delivery: the calendar, the three seeded channels, empty tables."""
    tables = {t: empty_frame(spark, storage_schema(t)) for t in STAR_TABLES}
    tables["dim_date"] = calendar(spark)
    tables["dim_channel"] = seed_channels(spark)
    return Warehouse(tables=tables, load_log=empty_frame(spark, storage_schema(LOAD_LOG)))


# ---------------------------------------------------------------------------
# Table builds for one group of deliveries, merged onto the current state
# ---------------------------------------------------------------------------
@dataclass
class Typed:
    """Typed rows of accepted deliveries, each with its load order ``seq`` and ``loaded_at``."""

    sales: DataFrame
    churn: DataFrame
    ab_test: DataFrame


def _max_or(df: DataFrame, c: str, default: int = 0) -> int:
    with _step(f"max {c}"):
        v = df.agg(F.max(c)).first()[0]
    return default if v is None else int(v)


def build_dim_channel(current: DataFrame, sales: DataFrame) -> DataFrame:
    """Add every non-blank channel text not yet present, exactly as written.

    New names get ids above the current maximum, in order of the delivery that
    first brought them, then by name.
    """
    names = (sales.where(P.not_blank("channel"))
             .groupBy(F.col("channel").alias("channel_name"))
             .agg(F.min("seq").alias("first_seq")))
    new = names.join(current.select("channel_name"), "channel_name", "left_anti")
    new = assign_ids(new, "channel_id", _max_or(current, "channel_id"), "first_seq", ["channel_name"])
    return current.unionByName(new.select(F.col("channel_id").cast("int"), "channel_name"))


def build_dim_experiment(current: DataFrame, ab_test: DataFrame) -> DataFrame:
    """Add every experiment name not yet present; ids continue above the current maximum."""
    names = (ab_test.where(F.col("experiment_name").isNotNull())
             .groupBy("experiment_name").agg(F.min("seq").alias("first_seq")))
    new = names.join(current.select("experiment_name"), "experiment_name", "left_anti")
    new = assign_ids(new, "experiment_id", _max_or(current, "experiment_id"), "first_seq", ["experiment_name"])
    return current.unionByName(new.select(F.col("experiment_id").cast("int"), "experiment_name",
                                          F.lit(None).cast("string").alias("description")))


def build_dim_product(current: DataFrame, sales: DataFrame) -> DataFrame:
    """Add products not yet present with the category and name of their first accepted sale.

    The first sale is the earliest order date within the first delivery carrying
    the product, ties by smallest category then name. Existing products never change.

    Sales are first reduced to one row per product, category and name. Load order and order date make one
    number there, as minima of numbers need no sort of the sales; a later delivery never has an earlier loaded_at.
    """
    day = F.coalesce(F.datediff("order_date", F.lit(CALENDAR_START).cast("date")), F.lit(-1))
    versions = sales.groupBy("product_id", "category", "product_name").agg(
        F.min(F.col("seq").cast("bigint") * 1_000_000 + day).alias("place"), F.min("loaded_at").alias("loaded_at"))
    firsts = versions.groupBy("product_id").agg(
        F.min(F.struct("place", "category", "product_name", "loaded_at")).alias("f"))
    new = (firsts.join(current.select("product_id"), "product_id", "left_anti")
           .select("product_id", F.col("f.category").alias("category"),
                   F.col("f.product_name").alias("product_name"), F.col("f.loaded_at").alias("created_at")))
    return current.unionByName(new)


def sale_dates(sales: DataFrame) -> DataFrame:
    """Earliest and latest order date per delivery and customer (batch_id, customer_id, min_date, max_date)."""
    return (sales.where(P.not_blank("customer_id")).groupBy("batch_id", "customer_id")
            .agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date")))


def sales_by_customer_delivery(sales: DataFrame) -> DataFrame:
    """Per delivery, customer and region of sale: earliest and latest order date.

    Aggregates partially before the shuffle, so a customer holding a large share
    of all sales (the guest account) costs a few rows per delivery and task. The region
    is a key, as a text that is kept next to a minimum would have all sales sorted.
    """
    return sales.groupBy("seq", "loaded_at", "customer_id", F.col("region").alias("first_region")).agg(
        F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"))


def first_sales(sales_cd: DataFrame) -> DataFrame:
    """Each customer's first delivery with sales: ``fs`` (seq, loaded_at, its first and last order date, region of the first).

    Takes rows as of :func:`sales_by_customer_delivery`, or one for each sale. Load order and day make one number, whose minima
    need no sort; a later delivery never has an earlier loaded_at.
    """
    start, seq, days = F.lit(CALENDAR_START).cast("date"), F.col("seq").cast("bigint"), F.lit(1_000_000)
    regions = sales_cd.groupBy("customer_id", "first_region").agg(
        F.min(seq * days + F.datediff("min_date", start)).alias("first"),
        F.min(seq * days + (days - 1 - F.datediff("max_date", start))).alias("last"),
        F.min("loaded_at").alias("loaded_at"))
    firsts = regions.groupBy("customer_id").agg(
        F.min(F.struct("first", "first_region")).alias("f"), F.min("last").alias("last"), F.min("loaded_at").alias("loaded_at"))
    return firsts.select("customer_id", F.struct(
        F.floor(F.col("f.first") / days).cast("int").alias("seq"), "loaded_at",
        F.date_add(start, (F.col("f.first") % days).cast("int")).alias("min_date"),
        F.date_add(start, (days - 1 - F.col("last") % days).cast("int")).alias("max_date"),
        F.col("f.first_region").alias("first_region")).alias("fs"))


def customer_changes(churn: DataFrame, sales_cd: DataFrame) -> DataFrame:
    """What a group of deliveries does to each customer it touches.

    Churn rows may carry the dates of their customer's sales in the delivery (see :func:`sale_dates`).

    Columns: customer_id; ``fc``, the first churn row (seq, first_seen candidate,
    loaded_at); ``lc``, the last churn row with the attributes it sets; ``fs``,
    the first delivery with sales (seq, loaded_at, dates, region); ``first_seq``.
    """
    if "min_date" not in churn.columns:
        dates = sales_cd.groupBy("seq", "customer_id").agg(F.min("min_date").alias("min_date"), F.max("max_date").alias("max_date"))
        churn = churn.join(dates, ["seq", "customer_id"], "left")
    cc = churn.groupBy("customer_id").agg(
        F.min(F.struct("seq", F.coalesce("min_date", "last_order_date").alias("first_seen"),
                       "loaded_at")).alias("fc"),
        F.max(F.struct("seq", "loaded_at", "region", "income_band", "membership_status",
                       F.col("churn_flag").alias("is_churned"),
                       F.col("max_date").alias("last_purchase"))).alias("lc"))
    out = cc.join(first_sales(sales_cd), "customer_id", "full_outer")
    return out.withColumn("first_seq", F.least(F.col("fc.seq"), F.col("fs.seq")))


def build_dim_customer(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge customer changes onto dim_customer.

    Churn rows set region, income band, membership, churn flag, last purchase and
    updated_at; a customer's first_seen_date and created_at are set once, when it
    enters. Customers seen only in sales enter as Unknown, Standard, not churned,
    with the region of their earliest sale, and later sales never change them.
    """
    e = current.select(*[F.col(c).alias(f"e_{c}") for c in current.columns]) \
               .withColumn("_exists", F.lit(True))
    j = e.join(changes, e["e_customer_id"] == changes["customer_id"], "full_outer")
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    upd = F.col("lc").isNotNull()
    by_churn = F.col("fc").isNotNull() & (F.col("fs").isNull() | (F.col("fc.seq") <= F.col("fs.seq")))

    def pick(from_churn, existing, new_default):
        return F.when(upd, from_churn).when(exists, existing).otherwise(new_default)

    def entered(existing, via_churn, via_sales):
        return F.when(exists, existing).when(by_churn, via_churn).otherwise(via_sales)

    return j.select(
        F.coalesce("e_customer_id", "customer_id").alias("customer_id"),
        F.col("e_customer_name").alias("customer_name"),
        pick(F.col("lc.region"), F.col("e_region"), F.col("fs.first_region")).alias("region"),
        pick(F.col("lc.income_band"), F.col("e_income_band"), F.lit("Unknown")).alias("income_band"),
        pick(F.col("lc.membership_status"), F.col("e_membership_status"), F.lit("Standard"))
        .alias("membership_status"),
        entered(F.col("e_first_seen_date"), F.col("fc.first_seen"), F.col("fs.min_date")).alias("first_seen_date"),
        pick(F.col("lc.last_purchase"), F.col("e_last_purchase_date"), F.col("fs.max_date"))
        .alias("last_purchase_date"),
        pick(F.col("lc.is_churned"), F.col("e_is_churned"), F.lit(False)).alias("is_churned"),
        entered(F.col("e_created_at"), F.col("fc.loaded_at"), F.col("fs.loaded_at")).alias("created_at"),
        pick(F.col("lc.loaded_at"), F.col("e_updated_at"), F.col("fs.loaded_at")).alias("updated_at"),
    )


def known_customers(current: DataFrame, changes: DataFrame) -> DataFrame:
    """(customer_id, known_seq): the load order from which each customer exists (0 = before this run)."""
    before = current.select("customer_id", F.lit(0).alias("known_seq"))
    entering = changes.select("customer_id", F.col("first_seq").alias("known_seq"))
    return before.unionByName(entering).groupBy("customer_id").agg(F.min("known_seq").alias("known_seq"))


def build_fact_churn(current: DataFrame, churn: DataFrame) -> DataFrame:
    """Upsert each customer's last accepted churn row; satisfaction and income are left alone."""
    last = churn.groupBy("customer_id").agg(F.max(F.struct(
        "seq", "churn_flag", "churn_date", "total_spend", "num_orders", "engagement_score",
        "last_order_date")).alias("l"))
    src = last.select(
        "customer_id",
        F.col("l.churn_flag").alias("churn_flag"),
        F.col("l.churn_date").alias("churn_date"),
        P.date_key(F.col("l.churn_date")).alias("date_key"),
        F.col("l.total_spend").alias("total_spend"),
        F.col("l.num_orders").alias("num_orders"),
        F.col("l.engagement_score").alias("engagement_score"),
        F.col("l.last_order_date").alias("last_order_date"),
    )
    loaded = ["churn_flag", "churn_date", "date_key", "total_spend", "num_orders", "engagement_score",
              "last_order_date"]
    return upsert(current, src, ["customer_id"], loaded)


def new_fact_sales(sales: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Sales rows with a non-blank channel, typed, with date key and channel id (sale_id not yet set)."""
    s = sales.where(P.not_blank("channel"))
    j = s.join(dim_channel, s["channel"] == dim_channel["channel_name"], "inner")
    return j.select(
        "customer_id", "product_id",
        P.date_key("order_date").alias("date_key"),
        "channel_id", "quantity", "revenue",
        F.col("cost").alias("cogs"),
        "gross_profit", "batch_id",
        (F.year("order_date") * 100 + F.month("order_date")).cast("int").alias("sale_month"),
    )


def new_fact_ab_test(ab_test: DataFrame, known: DataFrame, dim_experiment: DataFrame) -> DataFrame:
    """A/B rows whose user is a customer after its delivery's customer updates; others are dropped."""
    k = known.withColumnRenamed("customer_id", "_cid")
    kept = ab_test.join(k, (ab_test["user_id"] == k["_cid"]) & (k["known_seq"] <= ab_test["seq"]), "left_semi")
    j = kept.join(dim_experiment.select("experiment_id", "experiment_name"), "experiment_name", "left")
    return j.select(
        "user_id", "experiment_id", "group_name", "converted",
        P.date_key("conversion_date").alias("date_key"),
        F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(12,2)")).alias("revenue"),
        "batch_id",
    )


# ---------------------------------------------------------------------------
# Runs and commits
# ---------------------------------------------------------------------------
def _typed_accepted(checked: Feeds, accepted: DataFrame) -> Typed:
    """Typed rows of the accepted deliveries with their load order (from rows validated earlier).

    ``accepted`` has one small row per delivery, so it goes to the rows: none of them is moved.
    """
    acc = F.broadcast(accepted.select("batch_id", "seq", "loaded_at"))
    out = {}
    for feed, df in checked.items():
        out[feed] = df.drop("loaded_at", "violating").join(acc, "batch_id", "inner")
    return Typed(**out)


def check_feeds(spark: SparkSession, store: WarehouseStore, feeds: Feeds, run: str) -> Feeds:
    """Validate every feed row once and keep the typed rows for the load.

    Each feed is read and parsed once; the typed rows with a flag telling whether
    they break any rule are written to the run's work folder, and everything
    after reads them from there.
    """

    def keep(feed: str, checked: DataFrame, *more: str) -> DataFrame:
        # The load needs the typed columns that the star holds and whether the row breaks any rule, nothing more.
        return typed(feed, checked, keep=("violating", *more)).drop(*NOT_LOADED[feed])

    def sales_and_churn() -> tuple[str, str]:
        sales = store.write_work(keep("sales", with_rules("sales", feeds.sales)), "checked_sales", run)
        # Churn rows meet their customer's sales here once, for the check and for the dates that the customer table takes from them.
        dates = sale_dates(spark.read.parquet(sales))
        return sales, store.write_work(keep("churn", with_rules("churn", feeds.churn, dates), "min_date", "max_date"), "checked_churn", run)

    (sales, churn), ab = together(
        sales_and_churn,
        lambda: store.write_work(keep("ab_test", with_rules("ab_test", feeds.ab_test)), "checked_ab_test", run))
    return Feeds(sales=spark.read.parquet(sales), churn=spark.read.parquet(churn), ab_test=spark.read.parquet(ab))


def _apply_group(spark: SparkSession, store: WarehouseStore, state: Warehouse, live: dict[str, list[str]],
                 version: int, feeds: Feeds, group: list[dict], commit: bool = True) -> dict[str, list[str]]:
    """Apply one group of deliveries (status rows in load order) and commit them as one version."""
    token = store.new_token(version)
    live = {k: list(v) for k, v in live.items()}
    accepted_rows = [r for r in group if r["accepted"]]
    status = spark.createDataFrame(
        [(r["batch_id"], r["loaded_at"], r["seq"], r["accepted"], r["sales_rows"], r["churn_rows"],
          r["ab_rows"], r["violating_rows"]) for r in group],
        "batch_id bigint, loaded_at timestamp_ntz, seq int, accepted boolean, sales_rows bigint, "
        "churn_rows bigint, ab_rows bigint, violating_rows bigint")

    if not live:
        # First commit of a new warehouse: the calendar, and the seeded channels if nothing else comes.
        live["dim_date"] = [store.write(state.stored("dim_date"), "dim_date", token)]
        if not accepted_rows:
            live["dim_channel"] = [store.write(state.stored("dim_channel"), "dim_channel", token)]

    added_paths = {}
    if accepted_rows:
        accepted = status.where("accepted")
        typed = _typed_accepted(feeds, accepted)

        def rewrite(table: str, df: DataFrame) -> DataFrame:
            live[table] = [store.write(df, table, token)]
            out = store.read(table, live[table])
            state.tables[table] = out
            return out

        # Appended facts: ids continue above the current maximum, kept in the manifest.
        def sales() -> None:
            dim_channel = rewrite("dim_channel", build_dim_channel(state.stored("dim_channel"), typed.sales))
            base = _id_watermark(live, state, "fact_sales", "sale_id")
            rows = new_fact_sales(typed.sales, dim_channel).withColumn("sale_id", F.monotonically_increasing_id() + F.lit(base + 1))
            # A delivery's sales lie in few months, so each task writes its own files for these: no sale is moved or sorted.
            with files_kept_open(spark):
                added_paths["fact_sales"] = store.write(rows, "fact_sales", token, partition_by=["sale_month"])

        def customers() -> DataFrame:
            each_sale = typed.sales.select("seq", "loaded_at", "customer_id", F.col("order_date").alias("min_date"),
                                           F.col("order_date").alias("max_date"), F.col("region").alias("first_region"))
            changes = spark.read.parquet(store.write_work(customer_changes(typed.churn, each_sale), "customer_changes", token))
            known = store.write_work(known_customers(state.stored("dim_customer"), changes), "known", token)
            rewrite("dim_customer", build_dim_customer(state.stored("dim_customer"), changes))
            return spark.read.parquet(known)

        dim_experiment, known, *_ = together(
            lambda: rewrite("dim_experiment", build_dim_experiment(state.stored("dim_experiment"), typed.ab_test)),
            customers,
            sales,
            lambda: rewrite("dim_product", build_dim_product(state.stored("dim_product"), typed.sales)),
            lambda: rewrite("fact_churn", build_fact_churn(state.stored("fact_churn"), typed.churn)))
        base = _id_watermark(live, state, "fact_ab_test", "ab_test_id")
        ab_rows = (new_fact_ab_test(typed.ab_test, known, dim_experiment)
                   .withColumn("ab_test_id", F.monotonically_increasing_id() + F.lit(base + 1)))
        added_paths["fact_ab_test"] = store.write(ab_rows, "fact_ab_test", token)
        for t, p in added_paths.items():
            live.setdefault(t, []).append(p)

    # Rows each delivery appended, and the new id high-water marks (one small row per delivery).
    added: dict[str, dict[int, int]] = {"fact_sales": {}, "fact_ab_test": {}}
    for t, id_col in (("fact_sales", "sale_id"), ("fact_ab_test", "ab_test_id")):
        if t in added_paths:
            rows = (store.read(t, [added_paths[t]]).groupBy("batch_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.max(id_col).alias("top")).collect())
            added[t] = {r["batch_id"]: r["n"] for r in rows}
            tops = [r["top"] for r in rows if r["top"] is not None]
            if tops:
                live[max_id_key(t)] = [str(max(tops))]
    log = spark.createDataFrame(
        [(r["batch_id"], r["loaded_at"], "loaded" if r["accepted"] else "rejected", r["sales_rows"],
          r["churn_rows"], r["ab_rows"], r["violating_rows"], added["fact_sales"].get(r["batch_id"], 0),
          added["fact_ab_test"].get(r["batch_id"], 0)) for r in group],
        storage_schema(LOAD_LOG))
    live.setdefault(LOAD_LOG, []).append(store.write(log.coalesce(1), LOAD_LOG, token))
    if commit:
        store.commit(version, live)
        store.remove_work(token)
    return live


def _id_watermark(live: dict[str, list[str]], state: Warehouse, table: str, id_col: str) -> int:
    """Largest id in use: from the manifest, or by scanning the table when the manifest lacks it."""
    key = max_id_key(table)
    if key in live:
        return int(live[key][0])
    return _max_or(state.stored(table), id_col)


def plan_deliveries(feeds: Feeds, checked: bool = False) -> list[dict]:
    """Validate every delivery and return its status rows in load order (one small row per delivery)."""
    status = delivery_status(feeds if checked else feeds_with_rules(feeds))
    return [r.asDict() for r in status.orderBy("seq").collect()]


def next_deliveries(feeds: Feeds, n: int) -> Feeds:
    """The rows of the first n deliveries in load order."""
    stamps = [df.groupBy("batch_id").agg(F.min("loaded_at").alias("loaded_at")) for _, df in feeds.items()]
    order = reduce(DataFrame.unionAll, stamps).groupBy("batch_id").agg(F.min("loaded_at").alias("loaded_at"))
    first = [r["batch_id"] for r in order.orderBy("loaded_at", "batch_id").limit(n).collect()]
    return feeds.where(F.col("batch_id").isin(first))


def load_deliveries(spark: SparkSession, feeds: Feeds, root: str, *, deliveries_per_commit: int | None = None,
                    max_commits: int | None = None, reapply: bool = False) -> Warehouse:
    """Apply the feeds' deliveries not yet committed under ``root`` and return the committed warehouse.

    Deliveries already recorded in the load log are skipped, so re-running after a
    stop finishes the remaining ones exactly once; a stop in the middle of a
    commit leaves only unreferenced files. ``reapply`` applies the given
    deliveries again even if committed (an incremental re-load).
    ``max_commits`` bounds the work of one run.
    """
    store = WarehouseStore(spark, root)
    version, live = store.latest()
    state = store.open() if version else empty_warehouse(spark)
    if version and not reapply:
        done = state.load_log.select("batch_id").distinct()
        feeds = feeds.only_batches(done, how="left_anti")
    if deliveries_per_commit and max_commits is not None:
        # Later deliveries are left to later runs, which check them then.
        feeds = next_deliveries(feeds, deliveries_per_commit * max_commits)
    run = f"run-{uuid.uuid4().hex[:12]}"
    feeds = check_feeds(spark, store, feeds, run)
    with _step("plan"):
        plan = plan_deliveries(feeds, checked=True)
    if not plan and version:
        store.remove_work(run)
        return state
    step = deliveries_per_commit or len(plan) or 1
    groups = [plan[i:i + step] for i in range(0, len(plan), step)] or [[]]
    for n, group in enumerate(groups):
        if max_commits is not None and n >= max_commits:
            break
        version += 1
        live = _apply_group(spark, store, state, live, version, feeds, group)
        state = store.warehouse(version, live)
    store.remove_work(run)
    return store.warehouse(version, live) if version else store.open()


def write_uncommitted(spark: SparkSession, feeds: Feeds, root: str) -> None:
    """Write the next pending delivery's tables without committing them, as a load stopped mid-delivery does.

    Used by restart drills: the files stay unreferenced and a later load must ignore them.
    """
    store = WarehouseStore(spark, root)
    version, live = store.latest()
    state = store.open() if version else empty_warehouse(spark)
    if version:
        feeds = feeds.only_batches(state.load_log.select("batch_id").distinct(), how="left_anti")
    feeds = check_feeds(spark, store, next_deliveries(feeds, 1), f"run-{uuid.uuid4().hex[:12]}")
    plan = plan_deliveries(feeds, checked=True)
    if plan:
        _apply_group(spark, store, state, live, version + 1, feeds, plan[:1], commit=False)


def load_log(wh: Warehouse) -> DataFrame:
    """The per-delivery load log, one row per applied delivery."""
    return wh.load_log.select(*LOAD_LOG_COLUMNS)


def load_csv_delivery(spark: SparkSession, folder: str, root: str, batch_id: int | None = None, loaded_at: str | None = None,
                      by_name: bool = False) -> Warehouse:
    """Load one delivery of three CSV files into the warehouse under root.

    Without a batch_id the delivery is numbered after the last one in the load log; loaded_at is now unless given. A batch_id
    that was loaded before changes nothing. The header is skipped and columns are taken by position, or by_name.
    """
    if batch_id is None:
        wh = WarehouseStore(spark, root).open()
        batch_id = 1 + ((wh and wh.load_log.agg(F.max("batch_id")).first()[0]) or 0)
    loaded_at = loaded_at or dt.datetime.now().isoformat(sep=" ", timespec="seconds")
    return load_deliveries(spark, read_delivery_csv(spark, folder, batch_id, loaded_at, by_name), root)


def warehouse_from_frames(tables: dict[str, DataFrame], spark: SparkSession) -> Warehouse:
    """A warehouse made of given DataFrames (missing tables empty), e.g. for checks on hand-made data."""
    full = {}
    for t in STAR_TABLES:
        if t in tables:
            df = tables[t]
            for f in storage_schema(t).fields:
                if f.name not in df.columns:
                    df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
            full[t] = df.select(*[f.name for f in storage_schema(t).fields])
        else:
            full[t] = empty_frame(spark, storage_schema(t))
    return Warehouse(tables=full, load_log=empty_frame(spark, storage_schema(LOAD_LOG)))

