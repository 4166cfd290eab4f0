"""Date truncation and arithmetic for ``timestamp_ntz`` columns.

``date_trunc`` and Python datetime literals convert through the session time zone, which shifts
timestamps that fall in a DST gap. These expressions operate on wall-clock time only.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, make_dt_interval, trunc, weekday

TimestampLike = str | date | datetime

MICROS_PER_HOUR = 3_600_000_000


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_naive_datetime(value: TimestampLike) -> datetime:
    """Convert an ISO date or timestamp to a naive datetime. Raise ``ValueError`` for invalid input."""
    return datetime.fromisoformat(str(value)).replace(tzinfo=None)


def timestamp_lit(value: TimestampLike) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(to_naive_datetime(value).isoformat()).cast("timestamp_ntz")


def to_date(timestamp: Column | str) -> Column:
    return _column(timestamp).cast("date")


def day_start(timestamp: Column | str) -> Column:
    return to_date(timestamp).cast("timestamp_ntz")


def week_start(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "month")


def iso_weekday(timestamp: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(to_date(timestamp)) + 1


def is_weekend(timestamp: Column | str) -> Column:
    return iso_weekday(timestamp) >= 6


def at_hour(day: Column | str, hour: Column) -> Column:
    """Return the timestamp ``hour`` hours after the start of ``day``. Negative hours fall on an earlier day."""
    return day_start(day) + make_dt_interval(hours=hour)


def micros_between(start: Column | str, end: Column | str) -> Column:
    seconds = (_column(end) - _column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def epoch_micros(timestamp: Column | str) -> Column:
    """Return wall-clock microseconds since 1970-01-01, usable as a numeric sort key."""
    return micros_between(timestamp_lit("1970-01-01"), timestamp)
