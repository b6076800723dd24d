"""Local business time of a UTC instant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_ZONE = "America/Santiago"


def local_time(ts: Column, zone: str = BUSINESS_ZONE) -> Column:
    """Wall-clock time in the business zone (daylight rules applied)."""
    return F.from_utc_timestamp(ts, zone)


def in_working_hours(local: Column) -> Column:
    """Monday-Thursday 07:00-18:30, Friday 07:00-17:00; start inclusive, end exclusive."""
    dow = F.dayofweek(local)  # 1 = Sunday ... 7 = Saturday
    minute = F.hour(local) * 60 + F.minute(local)
    weekday = dow.between(2, 5) & (minute >= 7 * 60) & (minute < 18 * 60 + 30)
    friday = (dow == 6) & (minute >= 7 * 60) & (minute < 17 * 60)
    return weekday | friday


def hours_between(start: Column, end: Column) -> Column:
    """Hours from start to end, fraction kept."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)


def whole_seconds_between(start: Column, end: Column) -> Column:
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint")
