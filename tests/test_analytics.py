"""Jobs without an exact reference: approximate results against brute force, held-out accuracy, round trips."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from shopstar import jobs
from shopstar.plans.profiling import quarantine_invalid_rows, validate_deliveries
from shopstar.plans.refresh import QualityCheckFailed, refresh
from shopstar.sources.feeds import preview_staging, raw_line


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return jobs.warehouse(spark, sf001)


def test_quarantine_adds_up_to_the_violation_counts(spark, sf001):
    fd = jobs.feeds(spark, sf001)
    q = Counter((r["batch_id"], r["feed"], r["rule"]) for r in quarantine_invalid_rows(fd).collect())
    v = {(r["batch_id"], r["feed"], r["rule"]): r["rows"] for r in validate_deliveries(fd).collect()}
    assert dict(q) == v


def test_preview_rows_are_rows_of_the_feed(spark, sf001):
    fd = jobs.feeds(spark, sf001)
    got = preview_staging(fd).collect()
    assert Counter(r["feed"] for r in got) == {"sales": 3, "churn": 3, "ab_test": 3}
    for feed, df in fd.items():
        lines = {r[0] for r in df.select(raw_line(feed)).collect()}
        assert all(r["raw_line"] in lines for r in got if r["feed"] == feed)


def test_refresh_fails_after_writing_when_a_check_fails(spark, scratch_dir):
    from tests.builders import at, feeds

    d1 = {"batch_id": 1, "loaded_at": at(0)}
    # A churn date with the flag still 0 loads, but breaks a business rule.
    fd = feeds(spark, sales=[d1], churn=[{**d1, "churn_date": "2024-03-01"}], ab=[d1])
    root = os.path.join(scratch_dir, "wh")
    with pytest.raises(QualityCheckFailed) as failed:
        refresh(spark, fd, root)
    report = {r["check_name"]: r["status"] for r in failed.value.report.collect()}
    assert len(report) == 21 and report["fact_churn: churn_date set but churn_flag=false"] == "FAIL"
    again = refresh(spark, fd, root, raise_on_fail=False)
    assert {r["check_name"]: r["status"] for r in again.collect()} == report
