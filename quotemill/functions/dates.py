"""Conversions between epoch milliseconds, UTC dates and the warehouse's integer keys."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.numbers import as_column, clamp

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Inclusive epoch millisecond bounds of years 1 to 9999. Timestamps outside this range are invalid.
FIRST_MS = -62_135_596_800_000
LAST_MS = 253_402_300_799_999


def utc_literal(timestamp: datetime | date) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def _epoch() -> Column:
    return utc_literal(date(1970, 1, 1))


def is_valid_timestamp(ms: Column | str) -> Column:
    return as_column(ms).between(FIRST_MS, LAST_MS)


def time_bucket(ms: Column | str, width_ms: int) -> Column:
    """Return the index of the time bucket containing ``ms`` (start inclusive, end exclusive)."""
    ms = as_column(ms)
    return F.call_function("div", ms, F.lit(width_ms)) - (ms % width_ms < 0).cast(
        "long"
    )


def utc_date(ms: Column | str) -> Column:
    return F.when(
        is_valid_timestamp(ms),
        F.date_from_unix_date(time_bucket(ms, DAY_MS).cast("int")),
    )


def clamped_utc_date(ms: Column | str) -> Column:
    """Return the UTC date, clamping out-of-range timestamps to the first or last valid date."""
    return utc_date(clamp(as_column(ms), FIRST_MS, LAST_MS))


def utc_time(ms: Column | str) -> Column:
    return F.when(is_valid_timestamp(ms), F.timestamp_add("MILLISECOND", ms, _epoch()))


def epoch_ms(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to whole epoch milliseconds."""
    seconds = (as_column(timestamp) - _epoch()).cast("decimal(18,6)")
    return F.floor(seconds * 1000).cast("long")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return month_key(date_col) * 100 + F.dayofmonth(date_col)


def month_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMM integer key."""
    return F.year(date_col) * 100 + F.month(date_col)


def date_from_key(key: Column | str) -> Column:
    """Parse a yyyyMMdd integer key as a date, returning null if it is invalid."""
    digits = as_column(key).cast("string")
    return parse_iso_date(
        F.regexp_replace(digits, r"^(\d{4})(\d{2})(\d{2})$", "$1-$2-$3")
    )


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null for invalid dates or other formats."""
    text = as_column(text)
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))
