"""Scalar column expressions: text parsing, calendar keys and safe ratios."""

from shopstar.functions.parse import (
    avg_decimal,
    blank_count_ratio,
    date_key,
    date_of_key,
    date_text_ok,
    decimal_text_ok,
    flag,
    integer_text_ok,
    is_blank,
    month_boundaries,
    not_blank,
    nullif_blank,
    parse_date,
    parse_decimal,
    parse_int,
    ratio,
    year_month,
)
