"""Conversions from epoch milliseconds to UTC dates, independent of the session time zone."""

import time

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def now_ms() -> int:
    """Return the current time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


def utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_ms / DAY_MS).try_cast("int"))


def utc_week_start(epoch_ms: Column) -> Column:
    """Truncate epoch milliseconds to the Monday that starts the UTC week."""
    return F.trunc(utc_date(epoch_ms), "week")


def utc_month_start(epoch_ms: Column) -> Column:
    """Truncate epoch milliseconds to the first day of the UTC month."""
    return F.trunc(utc_date(epoch_ms), "month")
