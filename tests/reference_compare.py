"""Compare a Spark job's result with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb


def normalise(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else format(v.normalize(), "f")
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_of(values) -> Counter:
    out = Counter()
    for row in values:
        norm = []
        for v in row:
            n = normalise(v)
            if isinstance(n, (int, float)) and not isinstance(n, bool):
                n = round(float(n), 9)
            elif isinstance(n, str):
                try:
                    if n.replace(".", "", 1).lstrip("-").isdigit():
                        n = round(float(n), 9)
                except ValueError:
                    pass
            norm.append(n)
        out[tuple(norm)] += 1
    return out


def duckdb_over_feeds(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("sales_raw", "churn_raw", "ab_test_raw"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = rows_of(spark_rows), rows_of(sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark only: {only_a}\nsql only: {only_b}"
