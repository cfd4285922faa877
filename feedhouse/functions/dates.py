"""Date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Exclusive bounds for treating a number as epoch seconds: September 2001 to the year 5138.
MIN_EPOCH_SECONDS = 10**9
MAX_EPOCH_SECONDS = 10**11


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return (
        F.year(day).cast("bigint") * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
    ).try_cast("int")


def from_epoch_seconds(number: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to the second, or null if outside the plausible range."""
    return F.when(
        (number > MIN_EPOCH_SECONDS) & (number < MAX_EPOCH_SECONDS),
        F.timestamp_seconds(F.floor(number)),
    )
