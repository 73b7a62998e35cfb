"""Small hand-made feed rows for tests.

Every value here is made up for the tests; none comes from a real delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from shopstar.schemas import AB_COLUMNS, CHURN_COLUMNS, SALES_COLUMNS
from shopstar.sources.feeds import Feeds, feeds_from_frames

SALE = {"order_id": "1", "customer_id": "C1", "product_id": "P1", "channel": "online", "order_date": "2024-01-05",
        "category": "Books", "product_name": "Atlas", "region": "North", "quantity": "1", "unit_price": "10.00",
        "revenue": "10.00", "cost": "6.00", "gross_profit": "4.00"}
CHURN = {"customer_id": "C1", "region": "North", "income_band": "Low", "membership_status": "Standard",
         "total_spend": "10.00", "num_orders": "1", "last_order_date": "2024-01-05", "days_since_last_order": "10",
         "engagement_score": "50", "churn_flag": "0", "churn_date": ""}
AB = {"user_id": "C1", "experiment_name": "exp_a", "group": "control", "converted": "0", "conversion_date": "",
      "revenue": "", "page_views": "3", "time_on_site_secs": "90"}


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 2, 1, 5, 0) + dt.timedelta(days=day)


def rows(template: dict, columns: list[str], items: list[dict]) -> list[tuple]:
    out = []
    for item in items:
        r = {**template, **item}
        out.append(tuple(r[c] for c in columns) + (r["batch_id"], r["loaded_at"]))
    return out


def feeds(spark: SparkSession, sales=(), churn=(), ab=()) -> Feeds:
    def frame(template, columns, items):
        schema = ", ".join(f"`{c}` string" for c in columns) + ", batch_id bigint, loaded_at timestamp_ntz"
        return spark.createDataFrame(rows(template, columns, list(items)), schema)

    return feeds_from_frames(frame(SALE, SALES_COLUMNS, sales), frame(CHURN, CHURN_COLUMNS, churn),
                             frame(AB, AB_COLUMNS, ab))
