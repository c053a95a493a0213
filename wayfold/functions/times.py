"""Date and time expressions. Timestamps are timezone-naive UTC, and results don't depend on the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc


def month_start(date_col: str = "date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def week_start(date_col: str = "date") -> Column:
    """Truncate a date to the Monday on or before it."""
    return trunc(date_col, "week")


def local_time(utc_time: str, timezone: str = "timezone") -> Column:
    """Convert a UTC timestamp to each row's IANA time zone, accounting for daylight saving."""
    return expr(f"convert_timezone('UTC', {timezone}, {utc_time})")


def interval_sql(duration: timedelta) -> str:
    """Format a duration as a SQL interval literal."""
    return f"INTERVAL '{duration.total_seconds():.6f}' SECOND"


def seconds_between(start: str, end: str) -> Column:
    """Return the exact difference in seconds, as a decimal with microsecond precision."""
    return expr(f"CAST({end} - {start} AS DECIMAL(20, 6))")


def time_slot(timestamp: str, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width time bucket. `width` is truncated to whole seconds."""
    seconds_since_year_one = (
        f"CAST({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS BIGINT)"
    )
    return expr(f"floor({seconds_since_year_one} / {int(width.total_seconds())})")
