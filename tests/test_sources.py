"""Landing CSV deliveries by position or by header, and staging."""

from __future__ import annotations

import os

from shopstar.sources.feeds import read_feed_csv, read_staging, stage_feeds, Feeds


def test_csv_by_position_skips_the_header_and_keeps_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sales.csv")
    # Made-up sales lines for the test; the header names do not matter when reading by position.
    with open(path, "w") as fh:
        fh.write("a,b,c,d,e,f,g,h,i,j,k,l,m\n")
        fh.write('88412,K77,Q5,store,2025-11-30,"Toys & Games","Kite, ""Red""",West,3,8.10,24.30,,6.45\n')
    df = read_feed_csv(spark, path, "sales", batch_id=7, loaded_at="2024-01-01 05:00:00")
    r = df.collect()[0]
    assert r["category"] == "Toys & Games" and r["product_name"] == 'Kite, "Red"'
    assert r["cost"] is None and r["quantity"] == "3" and r["batch_id"] == 7


def test_csv_by_name_renames_group_and_fills_missing_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "ab.csv")
    # Made-up A/B lines for the test, with columns in another order and two columns absent.
    with open(path, "w") as fh:
        fh.write("group,user_id,experiment_name,converted,revenue,conversion_date\n")
        fh.write("treatment,C001,exp_a,1,10.00,2023-01-09\n")
    df = read_feed_csv(spark, path, "ab_test", batch_id=1, loaded_at="2024-01-01 05:00:00", by_name=True)
    r = df.collect()[0]
    assert r["ab_group"] == "treatment" and r["user_id"] == "C001" and r["page_views"] == ""


def test_staging_round_trip_counts_rows_per_delivery(spark, sf001, scratch_dir):
    from shopstar.sources.feeds import read_feeds

    fd = read_feeds(spark, sf001)
    counts = stage_feeds(fd, scratch_dir)
    again = read_staging(spark, scratch_dir)
    assert isinstance(again, Feeds)
    for feed, df in again.items():
        assert df.count() == fd.get(feed).count()
        assert df.columns == fd.get(feed).columns
    assert counts.groupBy().sum("staged_rows").first()[0] == sum(fd.get(f).count() for f in ("sales", "churn",
                                                                                                "ab_test"))
