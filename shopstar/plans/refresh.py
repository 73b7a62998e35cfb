"""The scheduled refresh: load new deliveries, check the star, rebuild the dashboard datasets.

A run applies only deliveries not yet committed, writes the quality report and
every dashboard dataset under a new folder of the warehouse root, and then
fails (raises QualityCheckFailed) if any check failed. Tables and datasets
written before the failure stay valid; nothing is rolled back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopstar.plans import dashboards as D
from shopstar.plans import reports as R
from shopstar.plans.load import load_deliveries
from shopstar.plans.quality import dq_report
from shopstar.sources.feeds import Feeds

DASHBOARD_DATASETS = {
    "churn_kpi_cards": D.churn_kpi_cards,
    "churn_rate_by_month": D.churn_rate_by_month,
    "churn_rate_by_segment": D.churn_rate_by_segment,
    "slicer_values": D.slicer_values,
    "segment_profile": D.segment_profile,
    "churn_driver_scatter": D.churn_driver_scatter,
    "churn_decomposition": D.churn_decomposition,
    "churn_key_influencers": D.churn_key_influencers,
    "ab_matrix": D.ab_matrix,
    "ab_lift_by_experiment": D.ab_lift_by_experiment,
    "ab_conversion_trend": D.ab_conversion_trend,
    "ab_confidence_intervals": D.ab_confidence_intervals,
    "churn_by_churn_date": D.churn_by_churn_date,
    "monthly_revenue_by_channel": R.monthly_revenue_by_channel,
}


class QualityCheckFailed(RuntimeError):
    """Raised at the end of a refresh whose quality report has a FAIL; carries the report."""

    def __init__(self, report: DataFrame, failed: list[str]):
        super().__init__(f"{len(failed)} data-quality checks failed: {', '.join(failed)}")
        self.report = report
        self.failed = failed


def refresh(spark: SparkSession, feeds: Feeds, root: str, raise_on_fail: bool = True) -> DataFrame:
    """Apply new deliveries under root, write dq_report and the dashboard datasets, fail on any FAIL."""
    wh = load_deliveries(spark, feeds, root)
    run = f"{root}/refresh/version={wh.version:08d}-{uuid.uuid4().hex[:8]}"
    report_path = f"{run}/dq_report"
    dq_report(wh).write.mode("errorifexists").parquet(report_path)
    for name, build in DASHBOARD_DATASETS.items():
        build(wh).write.mode("errorifexists").parquet(f"{run}/dashboards/{name}")
    report = spark.read.parquet(report_path)
    failed = [r["check_name"] for r in report.where("status = 'FAIL'").select("check_name").collect()]
    if failed and raise_on_fail:
        raise QualityCheckFailed(report, failed)
    return report
