"""Commercial periods and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR = "calendar"
DAY26 = "day26"


def period_calendar(d: Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(d, "yyyy-MM")


def period_day26(d: Column) -> Column:
    """Old commercial period: 'yyyy-MM' of the date, one month later from day 26 on."""
    return F.date_format(
        F.add_months(d, F.when(F.dayofmonth(d) >= 26, 1).otherwise(0)), "yyyy-MM")


def period_by_rule(d: Column, rule: str = CALENDAR) -> Column:
    if rule == CALENDAR:
        return period_calendar(d)
    if rule == DAY26:
        return period_day26(d)
    raise ValueError(f"unknown period rule {rule!r}; use 'calendar' or 'day26'")


def period_key_text(key: Column) -> Column:
    """Integer period key yyyymm written as 'yyyy-MM'."""
    return F.date_format(F.to_date(key.cast("string"), "yyyyMM"), "yyyy-MM")


def month_start(d: Column) -> Column:
    """First day of the month, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(d, "MM")
