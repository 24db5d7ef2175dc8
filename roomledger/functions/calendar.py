"""Calendar column expressions (JVM built-ins only, so they stay in codegen).

The session time zone must be UTC (see :func:`roomledger.session.use_utc`);
dates derived from timestamps are UTC calendar dates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def month_range(month: str) -> tuple[_dt.date, _dt.date]:
    """First day of a ``yyyyMM`` month and first day of the next month."""
    if len(month) != 6 or not month.isdigit():
        raise ValueError(f"month must be yyyyMM, got {month!r}")
    year, mon = int(month[:4]), int(month[4:])
    start = _dt.date(year, mon, 1)
    end = _dt.date(year + mon // 12, mon % 12 + 1, 1)
    return start, end


def month_days(month: str) -> int:
    start, end = month_range(month)
    return (end - start).days


def utc_instant(day: _dt.date) -> Column:
    """Midnight UTC of ``day`` as a timestamp literal (folds to a constant,
    so comparisons against it are pushed down to the Parquet scan)."""
    return F.lit(f"{day.isoformat()} 00:00:00+00:00").cast("timestamp")


def date_literal(day: _dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def yyyymm(ts_or_date: Column) -> Column:
    return F.date_format(ts_or_date, "yyyyMM")


def trunc_div(value: Column, divisor: int) -> Column:
    """Exact integer division truncating toward zero (like Java's ``/``)."""
    return ((value - value % F.lit(divisor)) / F.lit(divisor)).cast("long")


def days_between(start_ts: Column, end_ts: Column) -> Column:
    """Calendar days from the UTC date of ``start_ts`` to that of ``end_ts``."""
    return F.datediff(utc_date(end_ts), utc_date(start_ts))


def monday_on_or_before(d: Column) -> Column:
    return F.date_sub(d, F.weekday(d))


def week_of_year(ts_or_date: Column) -> Column:
    """Week number where week 1 starts on the year's first Monday.

    Days before that Monday belong to the previous year's last week, so
    2008-12-29 and 2009-01-04 are week 52 and 2009-01-05 is week 1.
    """
    d = F.to_date(ts_or_date)
    return (F.floor((F.dayofyear(monday_on_or_before(d)) - 1) / 7) + 1).cast("int")


def days_in_month(ts_or_date: Column) -> Column:
    return F.dayofmonth(F.last_day(F.to_date(ts_or_date)))


def add_days_keep_time(ts: Column, days: Column) -> Column:
    return F.timestamp_add("DAY", days, ts)
