"""Typing of staged feed text into the warehouse's declared column types.

Blank text ('' or NULL) becomes NULL in every column; text that does not parse
becomes NULL too. No row is removed here: validation decides what is loaded.

Typing happens in two steps so each field is parsed once per load:
``with_parsed`` adds a ``_p_<field>`` column per typed field next to the text,
validation reads those, and ``typed`` projects the final typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.functions import parse as P
from shopstar.schemas import SCORE, staging_columns

# Typed fields of each feed and their kind; all other fields stay text.
TYPED_FIELDS = {
    "sales": {"order_date": "date", "quantity": "int", "unit_price": "money", "revenue": "money",
              "cost": "money", "gross_profit": "money"},
    "churn": {"total_spend": "money", "num_orders": "int", "last_order_date": "date",
              "days_since_last_order": "int", "engagement_score": "score", "churn_date": "date"},
    "ab_test": {"conversion_date": "date", "revenue": "money", "page_views": "int", "time_on_site_secs": "int"},
}
# Text fields read as flags: exactly '1' is true.
FLAG_FIELDS = {"churn": ["churn_flag"], "ab_test": ["converted"]}
# Output names of renamed fields.
TYPED_NAMES = {"ab_test": {"ab_group": "group_name"}}


def _parse(kind: str, c: str) -> Column:
    if kind == "date":
        return P.parse_date(c)
    if kind == "int":
        return P.parse_int(c)
    if kind == "score":
        return P.parse_decimal(c, SCORE)
    return P.parse_decimal(c)


def parsed(field: str) -> str:
    return f"_p_{field}"


def with_parsed(feed: str, stg: DataFrame) -> DataFrame:
    """The staging row plus one parsed column per typed field."""
    return stg.select("*", *[_parse(kind, c).alias(parsed(c)) for c, kind in TYPED_FIELDS[feed].items()])


def typed(feed: str, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project a row carrying parsed columns onto the declared typed columns of the feed (plus ``keep``)."""
    renames = TYPED_NAMES.get(feed, {})
    cols = []
    for c in staging_columns(feed):
        name = renames.get(c, c)
        if c in TYPED_FIELDS[feed]:
            cols.append(F.col(parsed(c)).alias(name))
        elif c in FLAG_FIELDS.get(feed, []):
            cols.append(P.flag(c).alias(name))
        else:
            cols.append(P.nullif_blank(c).alias(name))
    return df.select(*cols, "batch_id", "loaded_at", *keep)


def conform(feed: str, stg: DataFrame) -> DataFrame:
    """Type a staging DataFrame in one step."""
    return typed(feed, with_parsed(feed, stg))


def conform_sales(stg: DataFrame) -> DataFrame:
    return conform("sales", stg)


def conform_churn(stg: DataFrame) -> DataFrame:
    return conform("churn", stg)


def conform_ab_test(stg: DataFrame) -> DataFrame:
    return conform("ab_test", stg)
