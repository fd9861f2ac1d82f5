"""Time parsing and time-zone conversion on TIMESTAMP_NTZ columns.

Readings carry zone-less timestamps: ``ts_utc`` is a UTC wall clock and
``ts_local`` the city's wall clock.  Nothing depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a UTC time cell: yyyy-MM-dd HH:mm:ss with two-digit fields.
UTC_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_utc_time(text: Column) -> Column:
    """Parse a 'yyyy-MM-dd HH:mm:ss' UTC time; null for any other shape or an
    impossible calendar time such as 2016-02-30."""
    return F.when(text.rlike(UTC_TIME_SHAPE), text.try_cast("timestamp_ntz"))


def to_local_time(ts_utc: Column, timezone: Column) -> Column:
    """UTC wall clock to the wall clock of an IANA zone, daylight saving included."""
    return F.convert_timezone(F.lit("UTC"), timezone, ts_utc)


def offset_minutes(ts_utc: Column, ts_local: Column) -> Column:
    """Local minus UTC wall clock, in minutes."""
    return F.timestamp_diff("MINUTE", ts_utc, ts_local).cast("int")


def days_between(start: Column, end: Column) -> Column:
    """(end - start) in fractional days."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(86_400_000_000.0)
