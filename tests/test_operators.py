"""Generic operators: upsert, insert-if-absent, surrogate ids and distributed ranks."""

from __future__ import annotations

from bisect import bisect_left

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopstar.operators.merge import assign_ids, insert_if_absent, upsert
from shopstar.operators.rank import rank_score


def test_upsert_overwrites_listed_columns_even_with_null(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, v int, keep string")
    source = spark.createDataFrame([("a", None), ("c", 3)], "k string, v int")
    got = {r["k"]: (r["v"], r["keep"]) for r in upsert(target, source, ["k"], ["v"]).collect()}
    assert got == {"a": (None, "x"), "b": (2, "y"), "c": (3, None)}


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    source = spark.createDataFrame([("a", 5), ("b", 6)], "k string, v int")
    once = upsert(target, source, ["k"], ["v"])
    twice = upsert(once, source, ["k"], ["v"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_insert_if_absent_keeps_existing_rows_and_picks_the_first_new_one(spark):
    target = spark.createDataFrame([("P1", "old", 0)], "id string, name string, seq int")
    source = spark.createDataFrame([("P1", "new", 1), ("P2", "b", 2), ("P2", "a", 2), ("P2", "z", 1)],
                                   "id string, name string, seq int")
    got = {r["id"]: r["name"] for r in insert_if_absent(target, source, ["id"], ["seq", "name"]).collect()}
    assert got == {"P1": "old", "P2": "z"}


def test_assign_ids_follow_bucket_then_order(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("z", 1), ("c", 3)], "name string, bucket int")
    got = {r["name"]: r["id"] for r in assign_ids(df, "id", 10, "bucket", ["name"]).collect()}
    assert got == {"z": 11, "a": 12, "b": 13, "c": 14}


def scores(values):
    known = sorted(v for v in values if v is not None)
    return [1 + 5 * (bisect_left(known, v) if v is not None else len(known)) // len(values) for v in values]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=40))
def test_rank_score_counts_strictly_smaller_values(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "i int, v int")
    got = dict(df.select("i", rank_score(df, "v")).collect())
    assert [min(5, s) for s in scores(values)] == [min(5, got[i]) for i in range(len(values))]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_rank_score_of_many_rows_matches_a_sort(spark, adaptive):
    n = 260_000
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        # Distinct values, and values of which one holds a third of the rows.
        df = spark.range(n).selectExpr("id", "cast(id * 7919 % 260000 as decimal(12,2)) / 4 as a", "if(id % 3 = 0, 5, id % 1000) as b")
        got = df.select("a", "b", rank_score(df, "a").alias("sa"), rank_score(df, "b").alias("sb")).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(got) == n
    for value, score in (("a", "sa"), ("b", "sb")):
        below = got[value].astype(float).rank(method="min").astype(int) - 1
        assert (got[score] == 1 + 5 * below // n).all()
