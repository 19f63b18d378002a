"""Scalar column expressions: rates, month arithmetic and date parsing."""

from cumulus.functions.measures import (
    date_text,
    increase_contrast,
    months_before,
    parse_date_argument,
    percent_rate,
    request_date,
    safe_divide,
    today_utc,
    utc_date,
)

__all__ = [
    "date_text",
    "increase_contrast",
    "months_before",
    "parse_date_argument",
    "percent_rate",
    "request_date",
    "safe_divide",
    "today_utc",
    "utc_date",
]
