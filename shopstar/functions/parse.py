"""Column expressions that type delivered text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation, and all of them return NULL instead of raising, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.schemas import MONEY

# Accepted text forms of the typed feed fields.
# yyyy-mm-dd with a year from 0001 to 9999 (there is no calendar year 0).
# \A and \z: '$' would also match before a final line break.
DATE_PATTERN = r"\A([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]{1,10}(\.[0-9]+)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for NULL or the empty string (spaces are not blank)."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def not_blank(c: str | Column) -> Column:
    return ~is_blank(c)


def nullif_blank(c: str | Column) -> Column:
    return F.nullif(col(c), F.lit(""))


def date_text_ok(c: str | Column) -> Column:
    """True when the text is a real calendar date written yyyy-mm-dd."""
    c = col(c)
    return F.coalesce(c.rlike(DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(), F.lit(False))


def parse_date(c: str | Column) -> Column:
    c = col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast(T.DateType()))


def integer_text_ok(c: str | Column) -> Column:
    c = col(c)
    return F.coalesce(c.rlike(INTEGER_PATTERN) & c.try_cast(T.IntegerType()).isNotNull(), F.lit(False))


def parse_int(c: str | Column) -> Column:
    c = col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(T.IntegerType()))


def decimal_text_ok(c: str | Column) -> Column:
    return F.coalesce(col(c).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(c: str | Column, dtype: T.DecimalType = MONEY) -> Column:
    """Decimal text to a fixed-scale decimal, rounded half away from zero."""
    c = col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(dtype))


def negative(c: str | Column) -> Column:
    """True for decimal text below zero, judged before rounding: -0.004 is negative."""
    c = col(c)
    return c.rlike(DECIMAL_PATTERN) & c.rlike(r"\A-.*[1-9]")


def flag(c: str | Column) -> Column:
    """The feeds' boolean convention: exactly the text '1' is true, anything else false."""
    return F.coalesce(col(c) == F.lit("1"), F.lit(False))


def date_key(d: str | Column) -> Column:
    """Integer yyyymmdd key of a date column; NULL for a NULL date."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(T.IntegerType())


def date_of_key(k: str | Column) -> Column:
    k = col(k)
    return F.make_date(F.floor(k / 10000).cast("int"), F.floor(k / 100).cast("int") % 100, k % 100)


def year_month(d: str | Column) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(col(d), "yyyy-MM")


def month_boundaries(start: str | Column, end: str | Column) -> Column:
    """Calendar-month boundaries crossed from start to end (31 Jan to 1 Feb is 1)."""
    start, end = col(start), col(end)
    return ((F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))).cast(T.IntegerType())


def round_half_up(c: Column, scale: int, dtype: T.DataType | None = None) -> Column:
    """Round half away from zero (Spark's round, not bround), optionally casting the result."""
    r = F.round(c, scale)
    return r.cast(dtype) if dtype is not None else r


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double quotient that is NULL on a zero or NULL denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def blank_count_ratio(numerator: Column, denominator: Column) -> Column:
    """A measure-style ratio: NULL when the numerator count is 0 (a blank count) or the denominator is 0."""
    return ratio(F.nullif(numerator, F.lit(0)), denominator)


def avg_decimal(total: Column, n: Column, scale: int, dtype: T.DataType) -> Column:
    """Exact decimal mean rounded half away from zero, e.g. money per sale to cents."""
    return F.round(F.try_divide(total, n.cast(T.DecimalType(20, 0))), scale).cast(dtype)
