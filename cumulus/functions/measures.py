"""Column expressions shared by every report.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A request date is exactly 'YYYY-MM-DD', optionally followed by 'T' or one
# space and a 24-hour 'HH:MM:SS'. Whether the day exists is checked separately.
REQUEST_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Quotient as a double; NULL when the divisor is zero or either side is NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_rate(part: Column, whole: Column) -> Column:
    """100 * (part / whole), dividing first so the last digit matches the definition."""
    return F.lit(100.0) * safe_divide(part, whole)


def increase_contrast(recent: Column, earlier: Column) -> Column:
    """(recent - earlier) / (recent + earlier): how one increase compares with the one before."""
    return safe_divide(recent - earlier, recent + earlier)


def months_before(date: Column, months: int) -> Column:
    """The date `months` calendar months earlier, in one step, clamped to the month's last day."""
    return F.add_months(date, -months)


def date_text(date: Column) -> Column:
    """ISO 'yyyy-MM-dd' text of a date (a plain cast, independent of the session time zone)."""
    return date.cast("string")


def utc_date(timestamp: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(timestamp) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def request_date(text: Column) -> Column:
    """Date part of a request's start_date text, or NULL when the text is not a valid date.

    Valid texts are 'YYYY-MM-DD' naming a real calendar day, optionally followed by
    'T' or one space and a valid 'HH:MM:SS'. Spark's own casts are lenient
    ('2021', '2021-03-05 junk'), so the shape is checked first and the day is then
    required to survive a round trip through the calendar (rejecting '2021-02-30').
    """
    day_text = F.substring(text, 1, 10)
    parsed = F.try_to_date(day_text, "yyyy-MM-dd")
    well_formed = text.rlike(rf"\A{REQUEST_DATE_PATTERN}\z")
    real_day = F.date_format(parsed, "yyyy-MM-dd") == day_text
    return F.when(well_formed & real_day, parsed)


def parse_date_argument(value: str | _dt.date | _dt.datetime) -> _dt.date:
    """Strictly parse a scalar date argument ('YYYY-MM-DD', optionally with a time).

    Raises ValueError for anything else, so a malformed argument never turns into
    a silently empty report.
    """
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    if not isinstance(value, str) or not re.fullmatch(REQUEST_DATE_PATTERN, value):
        raise ValueError(f"not a date or date-time: {value!r}")
    return _dt.date.fromisoformat(value[:10])


def today_utc() -> _dt.date:
    """The current calendar date in UTC."""
    return _dt.datetime.now(_dt.timezone.utc).date()
