"""Text parsing never raises and accepts exactly the documented forms."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopstar.functions import parse as P

ODD = ["", " 1", "1 ", "+1", "-0", "0001", "2.0", "1e3", "١٢", "12345678901", "2147483648", "-2147483649",
       "2024-02-29", "2023-02-29", "2024-2-9", "2024-13-01", "0000-01-01", "9999-12-31", "1.005", "-1.005",
       "12345678901.00", "1234567890.999", ".5", "5.", "NaN", "null", "N/A"]
TEXT = st.one_of(st.sampled_from(ODD), st.text(alphabet="0123456789-.+e ", max_size=14),
                 st.from_regex(r"-?[0-9]{1,12}(\.[0-9]{1,4})?", fullmatch=True),
                 st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fullmatch=True))


def expected_int(v):
    if not re.fullmatch(r"-?[0-9]+", v):
        return None
    n = int(v)
    return n if -2**31 <= n < 2**31 else None


def expected_money(v):
    if not re.fullmatch(r"-?[0-9]{1,10}(\.[0-9]+)?", v):
        return None
    return Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def expected_date(v):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date(int(v[:4]), int(v[5:7]), int(v[8:]))
    except ValueError:
        return None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_parsers_match_their_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", P.parse_int("v").alias("i"), P.parse_decimal("v").alias("d"),
                     P.parse_date("v").alias("t"), P.is_blank("v").alias("b")).collect()
    for r in rows:
        v = r["v"]
        assert r["i"] == expected_int(v), v
        assert r["d"] == expected_money(v), v
        assert r["t"] == expected_date(v), v
        assert r["b"] == (v == "")


def test_odd_values_explicitly(spark):
    df = spark.createDataFrame([(v,) for v in ODD] + [(None,)], "v string")
    got = {r["v"]: (r["i"], r["d"], r["t"]) for r in
           df.select("v", P.parse_int("v").alias("i"), P.parse_decimal("v").alias("d"),
                     P.parse_date("v").alias("t")).collect()}
    assert got["2.0"][0] is None and got["-0"][0] == 0 and got["١٢"][0] is None
    assert got["1.005"][1] == Decimal("1.01") and got["-1.005"][1] == Decimal("-1.01")
    assert got["12345678901.00"][1] is None and got[".5"][1] is None
    assert got["2023-02-29"][2] is None and got["2024-02-29"][2] == dt.date(2024, 2, 29)
    assert got[None] == (None, None, None)
