"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return F.trunc(utc_day(timestamp), "week")


def utc_midnight(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC day."""
    return F.timestamp_seconds(period_index(timestamp, DAY) * DAY)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_utc(text: Column) -> Column:
    """Parse ``text`` as a UTC timestamp; return null unless it is valid and exactly 'YYYY-MM-DD hh:mm:ss'."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )
