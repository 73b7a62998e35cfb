"""Every job with reference SQL returns the same rows as that SQL run by DuckDB on the raw feeds."""

from __future__ import annotations

import pytest

from shopstar import jobs
from shopstar.plans.sql import from_feeds, reference_names

from tests.reference_compare import diff, duckdb_over_feeds, rows_of

# Jobs whose SQL states the result up to surrogate id values or which the SQL orders only partly.
NAMES = [n for n in reference_names() if hasattr(jobs, n)]


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_over_feeds(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, con, name):
    got = getattr(jobs, name)(spark, sf001)
    expected = con.sql(from_feeds(name))
    assert got.columns == expected.columns
    g, e = got.collect(), expected.fetchall()
    assert rows_of(g) == rows_of(e), diff(g, e)
