"""UTC calendar buckets of timestamps, independent of the session time zone.

Bucketing works on microseconds since the epoch, so an hour or a day is the
same whatever ``spark.sql.session.timeZone`` a caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts: str | Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(_c(ts)) / F.lit(HOUR_US)) * F.lit(HOUR_US))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of the timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(DAY_US)).cast("int"))


def utc_window_start(ts: str | Column, width_us: int) -> Column:
    """Start of the epoch-aligned window of ``width_us`` microseconds holding the timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(_c(ts)) / F.lit(width_us)) * F.lit(width_us))
