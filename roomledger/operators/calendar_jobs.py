"""Calendar jobs: DataFrame-to-DataFrame transforms over a time column.

They keep the long-standing rules of the hotel system's date helpers where
those differ from ISO or from Spark's defaults: a 12-hour clock hour, a
Sunday-0 weekday, a week number whose week 1 starts on the year's first
Monday, day differences in whole 24-hour periods and month differences
that count a started month.  Everything is a built-in expression, so the
jobs are narrow (no shuffle) and run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions import calendar as cal

SHIFT_UNITS = ("YEAR", "MONTH", "WEEK", "DAY", "HOUR", "MINUTE", "SECOND", "MILLISECOND")


def parse_date_text(text: Column, in_fmt: str = "yyyyMMdd") -> Column:
    """Timestamp at 00:00 UTC of a typed date, or NULL if it does not parse.

    For the compact ``yyyyMMdd`` layout the value must be exactly eight
    ASCII digits forming a real calendar date; padded, partial or other
    layouts give NULL.
    """
    parsed = F.try_to_timestamp(text, F.lit(in_fmt))
    if in_fmt == "yyyyMMdd":
        return F.when(text.rlike(r"^[0-9]{8}$"), parsed)
    return parsed


def normalize_dates(
    df: DataFrame, col: str, in_fmt: str = "yyyyMMdd", out_fmt: str = "yyyy-MM-dd", prefix: str | None = None
) -> DataFrame:
    """Add ``<prefix>_ts``, ``<prefix>_day`` and ``<prefix>_text`` parsed from a text column."""
    stem = prefix or col.removesuffix("_date")
    ts = parse_date_text(F.col(col), in_fmt)
    return (
        df.withColumn(f"{stem}_ts", ts)
        .withColumn(f"{stem}_day", F.to_date(F.col(f"{stem}_ts")))
        .withColumn(f"{stem}_text", F.date_format(F.col(f"{stem}_ts"), out_fmt))
    )


def calendar_attributes(df: DataFrame, col: str) -> DataFrame:
    """Add year, month, day, 12-hour clock hour, minute, second, weekday
    (Sunday 0), week of year (first-Monday rule) and days in month."""
    t = F.col(col)
    return df.withColumns(
        {
            "year": F.year(t),
            "month": F.month(t),
            "day": F.dayofmonth(t),
            "hour12": F.hour(t) % 12,
            "minute": F.minute(t),
            "second": F.second(t).cast("int"),
            "weekday": F.dayofweek(t) - 1,
            "week_of_year": cal.week_of_year(t),
            "days_in_month": cal.days_in_month(t),
        }
    )


def period_bounds(df: DataFrame, col: str) -> DataFrame:
    """Add the Monday-to-Sunday week, the day and the month around each time.

    Week and month bounds keep the time of day; the day runs from
    00:00:00.000 to 23:59:59.999.
    """
    t = F.col(col)
    wd = F.weekday(t)
    day_start = F.date_trunc("DAY", t)
    return df.withColumns(
        {
            "week_start": cal.add_days_keep_time(t, -wd),
            "week_end": cal.add_days_keep_time(t, F.lit(6) - wd),
            "day_start": day_start,
            "day_end": F.timestamp_add("MILLISECOND", F.lit(-1), F.timestamp_add("DAY", F.lit(1), day_start)),
            "month_first": cal.add_days_keep_time(t, F.lit(1) - F.dayofmonth(t)),
            "month_last": cal.add_days_keep_time(t, cal.days_in_month(t) - F.dayofmonth(t)),
        }
    )


def week_calendar(df: DataFrame, col: str) -> DataFrame:
    """Every week of every year from the smallest to the largest year of ``col``.

    ``weeks_in_year`` is the week number of 31 December; week ``w`` starts on
    the year's first Monday plus ``7 * (w - 1)`` days.  The year range is a
    one-row aggregate of the data; the weeks are generated from it.
    """
    years = df.agg(F.min(F.year(F.col(col))).alias("y0"), F.max(F.year(F.col(col))).alias("y1")).where(
        F.col("y0").isNotNull()
    )
    per_year = years.select(F.explode(F.sequence("y0", "y1")).alias("year")).withColumns(
        {
            "weeks_in_year": cal.week_of_year(F.make_date("year", F.lit(12), F.lit(31))),
            "first_monday": F.next_day(F.make_date(F.col("year") - 1, F.lit(12), F.lit(31)), "Mon"),
        }
    )
    weeks = per_year.select(
        "year", "weeks_in_year", "first_monday", F.explode(F.sequence(F.lit(1), F.col("weeks_in_year"))).alias("week")
    )
    start = F.date_add("first_monday", (F.col("week") - 1) * 7)
    return weeks.select(
        F.col("year").cast("int"),
        F.col("week").cast("int"),
        start.alias("week_start"),
        F.date_add(start, 6).alias("week_end"),
        F.col("weeks_in_year").cast("int"),
    )


def shift_dates(df: DataFrame, col: str, unit: str, amount: int, out: str = "shifted") -> DataFrame:
    """Move a time column by ``amount`` ``unit``\\ s.

    Years and months move the calendar date and clamp to the target month's
    last day, keeping the time of day; smaller units add exact durations.
    """
    unit = unit.upper()
    if unit not in SHIFT_UNITS:
        raise ValueError(f"unit must be one of {SHIFT_UNITS}")
    return df.withColumn(out, F.timestamp_add(unit, F.lit(int(amount)), F.col(col)))


def stay_durations(df: DataFrame, start: str, end: str) -> DataFrame:
    """Add the span from ``start`` to ``end`` in seven units.

    Milliseconds are whole epoch milliseconds subtracted; seconds to days
    divide them truncating toward zero (so days are whole 24-hour periods);
    months count a started month: ``12*dy + dm`` plus one when the end's day
    of month is later; years subtract year numbers.  NULL in, NULL out.
    """
    t, u = F.col(start), F.col(end)
    ms = F.unix_millis(u) - F.unix_millis(t)
    months = 12 * (F.year(u) - F.year(t)) + F.month(u) - F.month(t) + (F.dayofmonth(u) > F.dayofmonth(t)).cast("int")
    return df.withColumns(
        {
            "diff_ms": ms,
            "diff_seconds": cal.trunc_div(ms, 1_000),
            "diff_minutes": cal.trunc_div(ms, 60_000),
            "diff_hours": cal.trunc_div(ms, 3_600_000),
            "diff_days": cal.trunc_div(ms, 86_400_000),
            "diff_months": months.cast("int"),
            "diff_years": (F.year(u) - F.year(t)).cast("int"),
        }
    )


NORMALIZE_DATES_SQL = """
WITH p AS (
  SELECT booking_id, arrive_date,
         CASE WHEN regexp_full_match(arrive_date, '[0-9]{8}') THEN try_strptime(arrive_date, '%Y%m%d') END AS d
  FROM booking
)
SELECT booking_id, arrive_date, timezone('UTC', d) AS arrive_ts, CAST(d AS DATE) AS arrive_day,
       strftime(d, '%Y-%m-%d') AS arrive_text
FROM p
"""

CALENDAR_ATTRIBUTES_SQL = """
WITH t AS (SELECT checkin_room_id, checking_time, timezone('UTC', checking_time) AS u FROM stay)
SELECT checkin_room_id, checking_time, CAST(year(u) AS INTEGER) AS year, CAST(month(u) AS INTEGER) AS month,
       CAST(day(u) AS INTEGER) AS day, CAST(hour(u) % 12 AS INTEGER) AS hour12, CAST(minute(u) AS INTEGER) AS minute,
       CAST(second(u) AS INTEGER) AS second, CAST(dayofweek(u) AS INTEGER) AS weekday,
       CAST((dayofyear(CAST(u AS DATE) - CAST(isodow(u) - 1 AS INTEGER)) - 1) // 7 + 1 AS INTEGER) AS week_of_year,
       CAST(day(last_day(CAST(u AS DATE))) AS INTEGER) AS days_in_month
FROM t
"""

STAY_DURATIONS_SQL = """
WITH t AS (
  SELECT checkin_room_id, timezone('UTC', checking_time) AS t, timezone('UTC', true_chkout_time) AS u,
         epoch_us(true_chkout_time) // 1000 - epoch_us(checking_time) // 1000 AS ms
  FROM stay
)
SELECT checkin_room_id, ms AS diff_ms,
       CAST(trunc(ms / 1000.0) AS BIGINT) AS diff_seconds, CAST(trunc(ms / 60000.0) AS BIGINT) AS diff_minutes,
       CAST(trunc(ms / 3600000.0) AS BIGINT) AS diff_hours, CAST(trunc(ms / 86400000.0) AS BIGINT) AS diff_days,
       CAST(12 * (year(u) - year(t)) + month(u) - month(t) + CASE WHEN day(u) > day(t) THEN 1 ELSE 0 END AS INTEGER)
         AS diff_months,
       CAST(year(u) - year(t) AS INTEGER) AS diff_years
FROM t
"""

PERIOD_BOUNDS_SQL = """
WITH t AS (SELECT bookedroom_id, booktime, timezone('UTC', booktime) AS u FROM booked_room)
SELECT bookedroom_id, booktime,
       timezone('UTC', u - to_days(CAST(isodow(u) - 1 AS INTEGER))) AS week_start,
       timezone('UTC', u + to_days(CAST(7 - isodow(u) AS INTEGER))) AS week_end,
       timezone('UTC', date_trunc('day', u)) AS day_start,
       timezone('UTC', date_trunc('day', u) + INTERVAL 1 DAY - INTERVAL 1 MILLISECOND) AS day_end,
       timezone('UTC', u - to_days(CAST(day(u) - 1 AS INTEGER))) AS month_first,
       timezone('UTC', u + to_days(CAST(day(last_day(u)) - day(u) AS INTEGER))) AS month_last
FROM t
"""

WEEK_CALENDAR_SQL = """
WITH y AS (
  SELECT min(year(timezone('UTC', checking_time))) AS y0, max(year(timezone('UTC', checking_time))) AS y1 FROM stay
), years AS (
  SELECT unnest(generate_series(y0, y1)) AS year FROM y WHERE y0 IS NOT NULL
), w AS (
  SELECT year,
         CAST((dayofyear(make_date(year, 12, 31) - CAST(isodow(make_date(year, 12, 31)) - 1 AS INTEGER)) - 1) // 7 + 1
              AS INTEGER) AS weeks_in_year,
         make_date(year, 1, 1) + CAST((8 - isodow(make_date(year, 1, 1))) % 7 AS INTEGER) AS first_monday
  FROM years
)
SELECT CAST(year AS INTEGER) AS year, CAST(week AS INTEGER) AS week,
       first_monday + CAST(7 * (week - 1) AS INTEGER) AS week_start,
       first_monday + CAST(7 * (week - 1) + 6 AS INTEGER) AS week_end, weeks_in_year
FROM w, unnest(generate_series(1, weeks_in_year)) AS t(week)
"""

SHIFT_DATES_SQL = """
SELECT checkin_room_id, checking_time, timezone('UTC', timezone('UTC', checking_time) + INTERVAL 1 MONTH) AS shifted
FROM stay
"""
