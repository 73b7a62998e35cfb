"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the delivered feeds as Parquet tables sales_raw, churn_raw and
ab_test_raw. Jobs over the star share one warehouse per data folder: the first
job loads every delivery into a warehouse under the session's checkpoint folder
(spark.checkpoint.dir), later jobs read the committed tables.
"""

from __future__ import annotations

import hashlib
import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.plans import analytics as AN
from shopstar.plans import baskets as B
from shopstar.plans import corrections as C
from shopstar.plans import dashboards as D
from shopstar.plans import history as H
from shopstar.plans import insights as I
from shopstar.plans import load as L
from shopstar.plans import measures as M
from shopstar.plans import periods as P
from shopstar.plans import profiling as PR
from shopstar.plans import quality as Q
from shopstar.plans import reports as R
from shopstar.plans import retention as RT
from shopstar.operators.conform import conform_sales
from shopstar.schemas import FEED_TABLES, STAR_TABLES
from shopstar.session import checkpoint_root
from shopstar.sources.feeds import Feeds, preview_staging as _preview, read_delivery_files, read_feeds, stage_feeds as _stage, write_delivery_files
from shopstar.sources.store import ConcurrentCommit, Warehouse, WarehouseStore

_WAREHOUSES: dict[tuple[int, str], tuple[tuple, Warehouse]] = {}
log = logging.getLogger(__name__)


def _abs(data_dir: str) -> str:
    return data_dir if "://" in data_dir else os.path.abspath(data_dir)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/shopstar-runs/{name}-{uuid.uuid4().hex[:12]}"


def warehouse_root(spark: SparkSession, data_dir: str) -> str:
    """Where the warehouse loaded from data_dir lives: keyed by the folder's location alone, so that it outlives new files."""
    location = _abs(data_dir).removeprefix("file://").rstrip("/")
    return f"{checkpoint_root(spark)}/shopstar-warehouse/{hashlib.sha1(location.encode()).hexdigest()[:16]}"


def feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return read_feeds(spark, _abs(data_dir))


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The star of every delivery under data_dir; deliveries that its load log lacks are applied first.

    The feeds are only searched for such deliveries when their files are not those of this session's last search.
    """
    root, delivered = warehouse_root(spark, data_dir), feeds(spark, data_dir)
    key, files = (id(spark), root), _files(spark, data_dir, delivered)
    seen, wh = _WAREHOUSES.get(key, (None, None))
    if seen == files:
        return wh
    wh = WarehouseStore(spark, root).open()
    while wh is None or _pending(delivered, wh):
        try:
            wh = L.load_deliveries(spark, delivered, root)
            break
        except ConcurrentCommit:
            # Another process is loading too: go on from what it has committed.
            wh = WarehouseStore(spark, root).open()
    _WAREHOUSES[key] = files, wh
    return wh


def _files(spark: SparkSession, data_dir: str, delivered: Feeds) -> tuple:
    """What tells one state of the delivered files from another, without opening them: their names and when the tables changed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    tables = [path(f"{_abs(data_dir).rstrip('/')}/{t}.parquet") for t in FEED_TABLES.values()]
    changed = [t.getFileSystem(conf).getFileStatus(t).getModificationTime() for t in tables]
    return (*changed, *(hash(tuple(df.inputFiles())) for _, df in delivered.items()))


def _pending(delivered: Feeds, wh: Warehouse) -> bool:
    ids = delivered.sales.select("batch_id").union(delivered.churn.select("batch_id")).union(delivered.ab_test.select("batch_id"))
    return not ids.distinct().join(wh.load_log.select("batch_id"), "batch_id", "left_anti").isEmpty()


# ---------------------------------------------------------------------------
# Landing, validation and load
# ---------------------------------------------------------------------------
def stage_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_dir(spark, "staging")
    return _stage(feeds(spark, data_dir), out).orderBy("feed", "batch_id")


def preview_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return _preview(feeds(spark, data_dir))


def conform_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_sales(feeds(spark, data_dir).sales)


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.validate_deliveries(feeds(spark, data_dir)).orderBy("batch_id", "feed", "rule")


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_dir(spark, "quarantine")
    PR.quarantine_invalid_rows(feeds(spark, data_dir), out)
    return spark.read.parquet(out).select("feed", "batch_id", "rule", "raw_line")


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.load_log(warehouse(spark, data_dir)).orderBy("loaded_at", "batch_id")


def _star_table(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return warehouse(spark, data_dir).table(name)
    job.__name__ = f"build_{name}"
    job.__doc__ = f"The {name} table of the loaded star."
    return job


build_dim_customer = _star_table("dim_customer")
build_dim_product = _star_table("dim_product")
build_dim_channel = _star_table("dim_channel")
build_dim_experiment = _star_table("dim_experiment")
build_fact_sales = _star_table("fact_sales")
build_fact_churn = _star_table("fact_churn")
build_fact_ab_test = _star_table("fact_ab_test")


def reload_delivery(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Apply one delivery again on a copy of the loaded warehouse and report the tables' row counts.

    By default the most recently landed loaded delivery is re-applied.
    """
    base = warehouse(spark, data_dir)
    if batch_id is None:
        batch_id = (base.load_log.where(F.col("status") == "loaded")
                    .orderBy(F.desc("loaded_at"), F.desc("batch_id")).first()["batch_id"])
    root = scratch_dir(spark, "reload")
    copy = WarehouseStore(spark, root)
    base_paths = WarehouseStore(spark, warehouse_root(spark, data_dir)).latest()[1]
    copy.commit(1, base_paths)
    one = feeds(spark, data_dir).where(F.col("batch_id") == F.lit(batch_id))
    after = L.load_deliveries(spark, one, root, reapply=True)
    # The copy's log now holds the delivery twice; the entry this run wrote gives its status.
    new_log = [p for p in copy.latest()[1]["load_log"] if p not in base_paths["load_log"]]
    status = copy.read("load_log", new_log).where(F.col("batch_id") == F.lit(batch_id)).first()["status"]
    counts = {t: after.table(t).count() for t in STAR_TABLES}
    row = (int(batch_id), status, counts["fact_sales"], counts["fact_ab_test"], counts["fact_churn"],
           counts["dim_customer"], counts["dim_product"], counts["dim_channel"], counts["dim_experiment"],
           counts["dim_date"])
    return spark.createDataFrame([row], "batch_id bigint, status string, sales_rows bigint, ab_rows bigint, "
                                        "churn_rows bigint, customers bigint, products bigint, channels bigint, "
                                        "experiments bigint, dates bigint")


def resume_load_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart drill: a load that stops part-way (one delivery half-written) is run again to the end.

    The first sitting commits the first half of the deliveries, then writes the
    next delivery's files without committing them, as a stop in the middle of a
    delivery would. The second sitting re-runs the same load; it skips
    the committed deliveries and ignores the half-written files. Returns the
    resulting load log.
    """
    fd = feeds(spark, data_dir)
    root = scratch_dir(spark, "resume")
    plan = L.plan_deliveries(fd)
    half = max(len(plan) // 2, 1)
    L.load_deliveries(spark, fd, root, deliveries_per_commit=half, max_commits=1)
    L.write_uncommitted(spark, fd, root)
    wh = L.load_deliveries(spark, fd, root)
    return L.load_log(wh).orderBy("loaded_at", "batch_id")


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a warehouse with new deliveries, re-check it and rebuild the dashboards.

    Returns the quality report; the run's failure (any FAIL) is reported by
    :func:`shopstar.plans.refresh.refresh`, which raises after writing everything.
    """
    from shopstar.plans.refresh import QualityCheckFailed, refresh

    root = warehouse_root(spark, data_dir)
    try:
        report = refresh(spark, feeds(spark, data_dir), root)
    except QualityCheckFailed as failed:
        report = failed.report
    return report


def load_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every delivery as the three CSV files in which it arrives, load a new warehouse from these, and return its log."""
    run = scratch_dir(spark, "csv-deliveries")
    deliveries = write_delivery_files(feeds(spark, data_dir), f"{run}/files")
    wh = L.load_deliveries(spark, read_delivery_files(spark, f"{run}/files", deliveries), f"{run}/warehouse")
    return L.load_log(wh).orderBy("loaded_at", "batch_id")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that each customer has had, written as a table of its own."""
    out = scratch_dir(spark, "customer-history")
    H.customer_history(feeds(spark, data_dir), warehouse(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def repair_rejected_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rejected deliveries without the rows that break a rule, in a new warehouse, and report what they then add."""
    return C.repair_rejected_deliveries(feeds(spark, data_dir), warehouse(spark, data_dir), scratch_dir(spark, "repair"))


def withdraw_resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take deliveries that were sent twice out of a copy of the warehouse, and report what that removes."""
    return C.withdraw_resent_deliveries(feeds(spark, data_dir), warehouse(spark, data_dir), scratch_dir(spark, "resent"))


def forget_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forget customers without a trace since 2025 in a copy of the warehouse, and report what moved to the shared customer."""
    return RT.forget_inactive_customers(feeds(spark, data_dir), warehouse(spark, data_dir), scratch_dir(spark, "forget"))


def close_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by the month in which they are booked, out of books kept beside the warehouse."""
    wh = warehouse(spark, data_dir)
    return P.close_months(spark, wh, f"{warehouse_root(spark, data_dir)}/reports/booked_months")


def active_customers_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many customers bought in the 7, 30, 90 and 365 days up to each day, out of daily summaries kept beside the warehouse."""
    wh = warehouse(spark, data_dir)
    return P.active_customers_any_period(P.daily_customers(spark, wh, f"{warehouse_root(spark, data_dir)}/reports/daily_customers"), wh.dim_date)


# ---------------------------------------------------------------------------
# Reports, checks, dashboards, analytics
# ---------------------------------------------------------------------------
def _over_star(fn, name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(warehouse(spark, data_dir))
    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


monthly_revenue_by_channel = _over_star(R.monthly_revenue_by_channel, "monthly_revenue_by_channel")
churn_by_membership = _over_star(R.churn_by_membership, "churn_by_membership")
top_products = _over_star(R.top_products, "top_products")
ab_conversion = _over_star(R.ab_conversion, "ab_conversion")
revenue_by_channel = _over_star(R.revenue_by_channel, "revenue_by_channel")
churn_by_region = _over_star(R.churn_by_region, "churn_by_region")
ab_conversion_pct = _over_star(R.ab_conversion_pct, "ab_conversion_pct")
ab_conversion_revenue = _over_star(R.ab_conversion_revenue, "ab_conversion_revenue")
monthly_revenue_trend = _over_star(R.monthly_revenue_trend, "monthly_revenue_trend")
revenue_by_category_month = _over_star(R.revenue_by_category_month, "revenue_by_category_month")
monthly_active_customers = _over_star(R.monthly_active_customers, "monthly_active_customers")
customer_360 = _over_star(R.customer_360, "customer_360")
cohort_retention = _over_star(R.cohort_retention, "cohort_retention")
spend_reconciliation = _over_star(R.spend_reconciliation, "spend_reconciliation")

dq_row_counts = _over_star(Q.dq_row_counts, "dq_row_counts")
dq_orphans = _over_star(Q.dq_orphans, "dq_orphans")
dq_nulls = _over_star(Q.dq_nulls, "dq_nulls")
dq_business_rules = _over_star(Q.dq_business_rules, "dq_business_rules")
dq_duplicates = _over_star(Q.dq_duplicates, "dq_duplicates")


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 checks with PASS or FAIL, written as a report table beside the warehouse and read back."""
    out = f"{warehouse_root(spark, data_dir)}/reports/dq_report-{uuid.uuid4().hex[:12]}"
    Q.dq_report(warehouse(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


dq_min_rows = _over_star(Q.dq_min_rows, "dq_min_rows")
dq_sanity = _over_star(Q.dq_sanity, "dq_sanity")

churn_kpi_cards = _over_star(D.churn_kpi_cards, "churn_kpi_cards")
churn_overview_page = _over_star(D.churn_overview_page, "churn_overview_page")
churn_rate_by_month = _over_star(D.churn_rate_by_month, "churn_rate_by_month")
churn_rate_by_segment = _over_star(D.churn_rate_by_segment, "churn_rate_by_segment")
slicer_values = _over_star(D.slicer_values, "slicer_values")
segment_profile = _over_star(D.segment_profile, "segment_profile")
churn_driver_scatter = _over_star(D.churn_driver_scatter, "churn_driver_scatter")
churn_decomposition = _over_star(D.churn_decomposition, "churn_decomposition")
churn_key_influencers = _over_star(D.churn_key_influencers, "churn_key_influencers")
churn_by_churn_date = _over_star(D.churn_by_churn_date, "churn_by_churn_date")
customer_tenure_months = _over_star(D.customer_tenure_months, "customer_tenure_months")
churn_rate_by_tenure = _over_star(D.churn_rate_by_tenure, "churn_rate_by_tenure")
churned_revenue_by_month = _over_star(D.churned_revenue_by_month, "churned_revenue_by_month")
default_summaries = _over_star(D.default_summaries, "default_summaries")
ab_user_conversion_rate = _over_star(D.ab_user_conversion_rate, "ab_user_conversion_rate")
ab_matrix = _over_star(D.ab_matrix, "ab_matrix")
ab_lift_by_experiment = _over_star(D.ab_lift_by_experiment, "ab_lift_by_experiment")
ab_conversion_trend = _over_star(D.ab_conversion_trend, "ab_conversion_trend")
ab_confidence_intervals = _over_star(D.ab_confidence_intervals, "ab_confidence_intervals")
ab_lift_with_intervals = _over_star(D.ab_lift_with_intervals, "ab_lift_with_intervals")
experiment_revenue_per_user = _over_star(D.experiment_revenue_per_user, "experiment_revenue_per_user")

churn_risk_segments = _over_star(I.churn_risk_segments, "churn_risk_segments")
experiment_effect_on_churn = _over_star(I.experiment_effect_on_churn, "experiment_effect_on_churn")
ab_lift_resampled = _over_star(I.ab_lift_resampled, "ab_lift_resampled")
products_bought_together = _over_star(B.products_bought_together, "products_bought_together")
rfm_segments = _over_star(AN.rfm_segments, "rfm_segments")
customer_segments_kmeans = _over_star(AN.customer_segments_kmeans, "customer_segments_kmeans")
approx_distinct_buyers_by_month = _over_star(AN.approx_distinct_buyers_by_month, "approx_distinct_buyers_by_month")
approx_order_value_quantiles = _over_star(AN.approx_order_value_quantiles, "approx_order_value_quantiles")
approx_distinct_users_per_experiment = _over_star(AN.approx_distinct_users_per_experiment,
                                                  "approx_distinct_users_per_experiment")
approx_top_products = _over_star(AN.approx_top_products, "approx_top_products")

dropped_rows_report = _over_star(PR.dropped_rows_report, "dropped_rows_report")


def slice_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example slice: churn and conversion measures by customer region for two membership statuses."""
    return M.slice_measures(warehouse(spark, data_dir),
                            ["churn_rate", "total_customers", "churned_revenue", "conversion_rate", "test_users"],
                            by=["region"], filters={"membership_status": ["Standard", "Premium"]})


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability per churn-feed customer.

    The fitted model is saved beside the warehouse, and its holdout area under
    the ROC curve is written next to it (``<model>/../metrics``) and logged.
    """
    run = scratch_dir(spark, "churn-model")
    scores, auc = AN.churn_propensity(warehouse(spark, data_dir), model_path=f"{run}/model")
    spark.createDataFrame([("holdout_auc", float(auc))], "metric string, value double") \
        .write.mode("errorifexists").json(f"{run}/metrics")
    log.info("churn model holdout AUC %.4f, model at %s/model", auc, run)
    return scores


def _with_feeds(fn, name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(feeds(spark, data_dir), warehouse(spark, data_dir))
    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


product_name_conflicts = _with_feeds(PR.product_name_conflicts, "product_name_conflicts")
sales_region_conflicts = _with_feeds(PR.sales_region_conflicts, "sales_region_conflicts")
late_sales_by_delivery = _with_feeds(PR.late_sales_by_delivery, "late_sales_by_delivery")
customer_upsert_counts = _with_feeds(PR.customer_upsert_counts, "customer_upsert_counts")
channel_mix_by_sale_region = _with_feeds(PR.channel_mix_by_sale_region, "channel_mix_by_sale_region")


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.feed_column_profile(feeds(spark, data_dir)).orderBy("feed", "column_name")


def repeated_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.repeated_feed_rows(feeds(spark, data_dir)).orderBy("feed", "batch_id")
