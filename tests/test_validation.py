"""Delivery validation rules on hand-built rows, including the awkward ones."""

from __future__ import annotations

from shopstar.plans.profiling import quarantine_invalid_rows, validate_deliveries

from tests.builders import at, feeds


def _counts(df):
    return {(r["batch_id"], r["feed"], r["rule"]): r["rows"] for r in df.collect()}


def test_each_rule_is_counted_per_delivery_feed_and_rule(spark):
    b = {"batch_id": 1, "loaded_at": at(0)}
    fd = feeds(
        spark,
        sales=[{**b},
               {**b, "order_id": "2", "quantity": "0"},                      # out of range
               {**b, "order_id": "3", "quantity": "2.0"},                    # not an integer
               {**b, "order_id": "4", "order_date": "2023-02-30"},           # not a real date
               {**b, "order_id": "5", "order_date": "2019-12-31"},           # before the calendar
               {**b, "order_id": "6", "customer_id": "C" + "1" * 20},        # 21 characters
               {**b, "order_id": "7", "revenue": "-1.00"},                   # negative revenue
               {**b, "order_id": "8", "category": ""},                       # missing
               {**b, "order_id": "9", "cost": "", "channel": ""}],           # blanks allowed
        churn=[{**b, "customer_id": "C1"},
               {**b, "customer_id": "C2", "income_band": "medium", "last_order_date": ""},   # bad value, no sale
               {**b, "customer_id": "C3", "churn_flag": "true"},                              # just not churned
               {**b, "customer_id": "C3"},                                                    # same key twice
               {**b, "customer_id": "C4", "engagement_score": "1000"}],
        ab=[{**b}, {**b, "user_id": "X9", "group": "Control"}, {**b, "group": ""},
            {**b, "converted": "yes"}])
    got = _counts(validate_deliveries(fd))
    assert got == {
        (1, "sales", "out_of_range"): 3, (1, "sales", "bad_type"): 2, (1, "sales", "too_long"): 1,
        (1, "sales", "missing"): 1,
        (1, "churn", "bad_value"): 1, (1, "churn", "no_first_seen"): 1, (1, "churn", "duplicate_key"): 2,
        (1, "churn", "out_of_range"): 1,
        (1, "ab_test", "bad_value"): 1, (1, "ab_test", "missing"): 1,
    }


def test_clean_delivery_has_no_violations_and_quarantine_keeps_only_bad_rows(spark):
    good = {"batch_id": 1, "loaded_at": at(0)}
    bad = {"batch_id": 2, "loaded_at": at(1)}
    fd = feeds(spark, sales=[good, {**bad, "quantity": "x"}], churn=[good, bad], ab=[good])
    assert _counts(validate_deliveries(fd)) == {(2, "sales", "bad_type"): 1}
    q = quarantine_invalid_rows(fd).collect()
    assert [(r["feed"], r["batch_id"], r["rule"]) for r in q] == [("sales", 2, "bad_type")]
    assert q[0]["raw_line"].split(",")[8] == "x"


def test_line_breaks_small_negatives_and_overflow_are_rejected(spark):
    # Deliberately corrupted values.
    bad = [{"quantity": "5\n"}, {"revenue": "12.50\n"}, {"revenue": "-0.004"}, {"revenue": "9999999999.999"}, {"order_date": "2024-01-05\n"}]
    fd = feeds(spark, sales=[{"batch_id": i, "loaded_at": at(i), **b} for i, b in enumerate(bad)] + [{"batch_id": 9, "loaded_at": at(9), "revenue": "-0.00"}])
    assert {k[0] for k, n in _counts(validate_deliveries(fd)).items() if n} == set(range(len(bad)))
