"""Room stays: check-in joins, month clipping and occupancy reports.

A stay (one room used by one check-in) carries its room, its times and its
room price; the hotel and the bill (``sum_fee``) belong to the check-in.
All reports are exact aggregates over the stays; a stay's whole check-in
bill counts once per room and again in every month the stay touches.

Scale notes: ``check_in`` and ``stay`` both grow with the data, so their
join is a shuffle (sort-merge) join on ``check_in_id`` chosen by Catalyst;
month filters compare bare timestamp columns with constants and are pushed
into the Parquet scan.  Aggregations are partial (map-side) first, so a hot
hotel does not concentrate rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions import calendar as cal
from roomledger.operators.dimensions import join_dimension

CHECKIN_STAY_COLUMNS = (
    "check_in_id",
    "hotel_id",
    "sum_fee",
    "checkin_room_id",
    "roominfo_id",
    "checking_time",
    "true_chkout_time",
    "room_money",
)


def checkin_stays(check_in: DataFrame, stay: DataFrame) -> DataFrame:
    """Each stay with its check-in's hotel and bill (inner equi-join).

    Stays whose check-in is missing and check-ins without stays drop out;
    a repeated stay row repeats in the output.
    """
    ci = check_in.select("check_in_id", "hotel_id", "sum_fee")
    st = stay.select(
        "check_in_id", "checkin_room_id", "roominfo_id", "checking_time", "true_chkout_time", "room_money"
    )
    return ci.join(st, "check_in_id").select(*CHECKIN_STAY_COLUMNS)


def stays_overlapping_month(stay: DataFrame, month: str) -> DataFrame:
    """Stays with both times that touch the month: in < m1 and out >= m0.

    A stay checking in exactly at m1 is out; one leaving exactly at m0 is in.
    """
    m0, m1 = cal.month_range(month)
    return stay.where(
        F.col("checking_time").isNotNull()
        & F.col("true_chkout_time").isNotNull()
        & (F.col("checking_time") < cal.utc_instant(m1))
        & (F.col("true_chkout_time") >= cal.utc_instant(m0))
    )


def stays_within_month(stay: DataFrame, month: str) -> DataFrame:
    """Stays that begin and end inside the month, [m0, m1) on both times."""
    m0, m1 = cal.month_range(month)
    lo, hi = cal.utc_instant(m0), cal.utc_instant(m1)
    return stay.where(
        (F.col("checking_time") >= lo)
        & (F.col("checking_time") < hi)
        & (F.col("true_chkout_time") >= lo)
        & (F.col("true_chkout_time") < hi)
    )


def live_days(checking_time, true_chkout_time, m0, m1, strict: bool = False):
    """Days a stay occupies in the month [m0, m1) (all arguments are columns).

    ``lo`` is the later of the arrival date and m0, ``hi`` the earlier of the
    departure date and m1; the count is ``hi - lo`` days plus one extra day:

    * default (the long-standing report rule): when ``lo`` and ``hi`` share
      the day of the month, so a stay covering all of March counts 32 and a
      stay ending on 1 March counts 1;
    * ``strict=True``: only when arrival and departure fall on the same
      calendar date, so every multi-day stay's days over all months add up
      to its nights.

    Reversed stays are not checked and may count negative.
    """
    d_in, d_out = cal.utc_date(checking_time), cal.utc_date(true_chkout_time)
    lo = F.greatest(d_in, m0)
    hi = F.least(d_out, m1)
    extra_when = (d_in == d_out) if strict else (F.dayofmonth(lo) == F.dayofmonth(hi))
    return (F.datediff(hi, lo) + F.when(extra_when, 1).otherwise(0)).cast("int")


def stay_live_days(check_in: DataFrame, stay: DataFrame, month: str, strict: bool = False) -> DataFrame:
    """One row per stay touching ``month``, clipped to it, with its day count.

    ``room_money`` here is the check-in's whole bill (``sum_fee``).
    """
    m0, m1 = cal.month_range(month)
    touching = stays_overlapping_month(stay, month)
    joined = checkin_stays(check_in, touching)
    return joined.select(
        F.lit(month).alias("month"),
        "hotel_id",
        "roominfo_id",
        "checkin_room_id",
        F.col("sum_fee").alias("room_money"),
        live_days(
            F.col("checking_time"), F.col("true_chkout_time"), cal.date_literal(m0), cal.date_literal(m1), strict
        ).alias("live_days"),
        F.lit(cal.month_days(month)).cast("int").alias("month_days"),
    )


def _occupancy_aggregate(per_stay: DataFrame) -> DataFrame:
    return (
        per_stay.groupBy("month", "hotel_id", "roominfo_id")
        .agg(
            F.sum("room_money").cast("decimal(22,2)").alias("sum_money"),
            F.sum("live_days").cast("long").alias("sum_live_days"),
            F.max("month_days").cast("int").alias("all_days"),
        )
        .withColumn("live_rate", F.col("sum_live_days") / F.col("all_days"))
    )


def monthly_occupancy(check_in: DataFrame, stay: DataFrame, month: str, strict: bool = False) -> DataFrame:
    """Fees, occupied days and occupancy per (month, hotel, room).

    ``sum_money`` sums the check-in bills of the room's stays in the month,
    ``sum_live_days`` their clipped day counts, and ``live_rate`` divides by
    the month's length.  See :func:`live_days` for the two day-count rules.
    """
    return _occupancy_aggregate(stay_live_days(check_in, stay, month, strict))


def occupancy_series(check_in: DataFrame, stay: DataFrame, strict: bool = False) -> DataFrame:
    """The monthly occupancy report for every month the stays touch.

    Instead of one query per month, each stay is expanded into the months
    it touches (from its arrival month to its departure month) and all
    months are aggregated in one pass, so the plan has a single shuffle
    however many months the data spans.
    """
    months = stay_months(checkin_stays(check_in, stay))
    return occupancy_of(months, strict)


def stay_months(stay: DataFrame) -> DataFrame:
    """A row for each month that a stay touches, from ``m0`` to before ``m1``.

    Stays without both times, or ending in a month before they start, give none.
    """
    both = stay.where(F.col("checking_time").isNotNull() & F.col("true_chkout_time").isNotNull())
    first = F.trunc(cal.utc_date(F.col("checking_time")), "MM")
    last = F.trunc(cal.utc_date(F.col("true_chkout_time")), "MM")
    months = F.when(
        last >= first, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))
    return both.select("*", F.explode(months).alias("m0")).withColumn("m1", F.add_months("m0", 1))


def occupancy_of(months: DataFrame, strict: bool = False) -> DataFrame:
    """The occupancy report of rows of :func:`stay_months` with their hotel and bill."""
    per_stay = months.select(
        cal.yyyymm(F.col("m0")).alias("month"),
        "hotel_id",
        "roominfo_id",
        F.col("sum_fee").alias("room_money"),
        live_days(F.col("checking_time"), F.col("true_chkout_time"), F.col("m0"), F.col("m1"), strict).alias(
            "live_days"
        ),
        F.datediff("m1", "m0").alias("month_days"),
    )
    return _occupancy_aggregate(per_stay)


def hotel_monthly_occupancy(series: DataFrame, room_info: DataFrame) -> DataFrame:
    """Hotel occupancy per month against the hotel's room count.

    ``rooms`` counts the hotel's rooms in ``room_info`` (0 when none, and
    then ``live_rate`` is NULL).  Stays in unknown rooms, or in another
    hotel's room, still count toward their check-in's hotel.  The room
    count per hotel is a tiny aggregate, so the final join is cheap.
    """
    per_hotel = series.groupBy("month", "hotel_id").agg(
        F.countDistinct("roominfo_id").alias("rooms_used"),
        F.sum("sum_money").cast("decimal(22,2)").alias("sum_money"),
        F.sum("sum_live_days").cast("long").alias("sum_live_days"),
        F.max("all_days").cast("int").alias("all_days"),
    )
    rooms = room_info.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms"))
    out = per_hotel.join(rooms, "hotel_id", "left").withColumn("rooms", F.coalesce("rooms", F.lit(0)).cast("long"))
    return out.select(
        "month",
        "hotel_id",
        "rooms_used",
        "sum_money",
        "sum_live_days",
        "all_days",
        "rooms",
        F.try_divide(F.col("sum_live_days").cast("double"), F.col("rooms") * F.col("all_days")).alias("live_rate"),
    )


def revenue_per_available_room(check_in: DataFrame, stay: DataFrame, room_info: DataFrame) -> DataFrame:
    """Monthly hotel KPIs: occupied room-nights, room revenue, occupancy,
    average daily rate (ADR) and revenue per available room (RevPAR).

    Unlike the occupancy report, a stay's room price is spread over its
    nights: a night is a date D with date(in) <= D < date(out), and each
    month gets ``room_money * nights in month / nights``; a same-day stay
    gives its whole price to its arrival month and no night.  Stays without
    both times, or ending before they start, are left out.  Available
    room-nights are the hotel's rooms in ``room_info`` times the month's
    days; ratios are NULL when their divisor is 0.  A stay imported twice
    counts once.  Each stay is expanded to the months it spans and everything
    is aggregated in one pass.
    """
    both = stay_dedup(stay).where(
        F.col("checking_time").isNotNull()
        & F.col("true_chkout_time").isNotNull()
        & (F.col("true_chkout_time") >= F.col("checking_time"))
    )
    joined = checkin_stays(check_in, both)
    d_in = cal.utc_date(F.col("checking_time"))
    d_out = cal.utc_date(F.col("true_chkout_time"))
    last_night = F.greatest(F.date_sub(d_out, 1), d_in)
    months = F.sequence(F.trunc(d_in, "MM"), F.trunc(last_night, "MM"), F.expr("INTERVAL 1 MONTH"))
    exploded = joined.select(
        "hotel_id",
        F.col("room_money").cast("double").alias("price"),
        d_in.alias("d_in"),
        d_out.alias("d_out"),
        F.explode(months).alias("m0"),
    ).withColumn("m1", F.add_months("m0", 1))
    total = F.datediff("d_out", "d_in")
    inside = F.greatest(F.lit(0), F.datediff(F.least("d_out", "m1"), F.greatest("d_in", "m0")))
    share = F.when(total == 0, F.lit(1.0)).otherwise(inside / total)
    per_month = exploded.groupBy(cal.yyyymm(F.col("m0")).alias("month"), "hotel_id").agg(
        F.sum(inside).cast("long").alias("occupied_room_nights"),
        F.sum(F.col("price") * share).alias("room_revenue"),
        F.max(F.datediff("m1", "m0")).alias("month_days"),
    )
    rooms = room_info.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms"))
    out = per_month.join(rooms, "hotel_id", "left").withColumn("rooms", F.coalesce("rooms", F.lit(0)).cast("long"))
    available = F.col("rooms") * F.col("month_days")
    return out.select(
        "month",
        "hotel_id",
        "rooms",
        available.alias("available_room_nights"),
        "occupied_room_nights",
        "room_revenue",
        F.try_divide(F.col("occupied_room_nights").cast("double"), available).alias("occupancy"),
        F.try_divide(F.col("room_revenue"), F.col("occupied_room_nights")).alias("adr"),
        F.try_divide(F.col("room_revenue"), available).alias("revpar"),
    )


def hotel_revenue_ranking(occupancy: DataFrame) -> DataFrame:
    """Hotels ranked by the month's check-in fees (ties share a rank).

    The ranking window runs over one row per hotel, after aggregation.
    """
    per_hotel = occupancy.groupBy("hotel_id").agg(
        F.sum("sum_money").cast("decimal(22,2)").alias("sum_money"),
        F.sum("sum_live_days").cast("long").alias("sum_live_days"),
        F.countDistinct("roominfo_id").alias("rooms"),
    )
    order = Window.orderBy(F.col("sum_money").desc_nulls_last())
    return per_hotel.select(
        F.rank().over(order).cast("int").alias("revenue_rank"), "hotel_id", "sum_money", "sum_live_days", "rooms"
    )


def stay_dedup(stay: DataFrame) -> DataFrame:
    """One row per ``checkin_room_id``; repeats are whole copies, so any copy
    is the stay.  Idempotent."""
    return stay.dropDuplicates(["checkin_room_id"])


def double_booked_rooms(stay: DataFrame, room_info: DataFrame) -> DataFrame:
    """Periods in which stays of several check-ins held one room at once.

    A stay holds its room from arrival until just before departure.  What one
    check-in holds is merged first, so repeated and adjoining stays count once.
    Arrivals and departures in order of time then give the number of check-ins
    in the room between any two of them.  All windows run over one room.
    """
    room = Window.partitionBy("roominfo_id")
    own = Window.partitionBy("roominfo_id", "check_in_id").orderBy("start", "end")
    held = stay.where(F.col("checking_time") < F.col("true_chkout_time")).select(
        "roominfo_id", "check_in_id", F.col("checking_time").alias("start"), F.col("true_chkout_time").alias("end")
    )
    apart = F.coalesce(F.col("start") > F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    held = (
        held.withColumn("apart", apart)
        .withColumn("part", F.count_if("apart").over(own.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("roominfo_id", "check_in_id", "part")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    turns = held.select("roominfo_id", F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
    in_order = room.orderBy("at")
    levels = (
        turns.groupBy("roominfo_id", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("inside", F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("until", F.lead("at").over(in_order))
        .withColumn("begins", (F.col("inside") >= 2) & (F.coalesce(F.lag("inside").over(in_order), F.lit(0)) < 2))
        .withColumn("conflict", F.count_if("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    periods = levels.where("inside >= 2").groupBy("roominfo_id", "conflict").agg(F.min("at").alias("conflict_start"), F.max("until").alias("conflict_end"), F.max("inside").alias("most_at_once"))
    involved = periods.join(held, "roominfo_id").where((F.col("start") < F.col("conflict_end")) & (F.col("end") > F.col("conflict_start")))
    out = involved.groupBy("roominfo_id", "conflict_start", "conflict_end", "most_at_once").agg(F.countDistinct("check_in_id").alias("check_ins"))
    return join_dimension(out, room_info.select("roominfo_id", "hotel_id"), "roominfo_id", "left").select(
        "roominfo_id", "hotel_id", "conflict_start", "conflict_end", "check_ins", "most_at_once"
    )


def open_stays(stays_with_hotel: DataFrame, instant: str) -> DataFrame:
    """Rooms in house at ``instant`` (``yyyy-MM-dd HH:mm:ss`` UTC) and hours in."""
    t = F.lit(f"{instant}+00:00").cast("timestamp")
    inside = stays_with_hotel.where(
        (F.col("checking_time") <= t) & (F.col("true_chkout_time").isNull() | (F.col("true_chkout_time") > t))
    )
    micros = F.unix_micros(t) - F.unix_micros(F.col("checking_time"))
    return inside.select(
        "hotel_id",
        "checkin_room_id",
        "roominfo_id",
        "checking_time",
        cal.trunc_div(micros, cal.MICROS_PER_HOUR).alias("hours_in"),
    )


def in_house_daily(stays_with_hotel: DataFrame) -> DataFrame:
    """Night audit: rooms and stays in house per hotel and night.

    A stay occupies night D when date(in) <= D < date(out); each stay is
    expanded to its nights (bounded by its length) and counted in one
    aggregation keyed by (hotel, night).
    """
    d_in = cal.utc_date(F.col("checking_time"))
    d_out = cal.utc_date(F.col("true_chkout_time"))
    nights = F.when(d_out > d_in, F.sequence(d_in, F.date_sub(d_out, 1))).otherwise(F.array().cast("array<date>"))
    exploded = stays_with_hotel.where(
        F.col("checking_time").isNotNull() & F.col("true_chkout_time").isNotNull()
    ).select("hotel_id", "roominfo_id", F.explode(nights).alias("night"))
    return exploded.groupBy("hotel_id", "night").agg(
        F.countDistinct("roominfo_id").alias("rooms_occupied"), F.count(F.lit(1)).alias("stays")
    )


def hotel_daily_occupancy(audit: DataFrame, room_info: DataFrame) -> DataFrame:
    """Nightly occupancy rate per hotel: rooms in house (from the night audit
    of :func:`in_house_daily`) against the hotel's rooms in ``room_info``.

    ``rooms`` is 0 for a hotel missing from the room list, and then
    ``occupancy`` is NULL.  The room count per hotel is a tiny aggregate.
    """
    rooms = room_info.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms"))
    out = audit.join(rooms, "hotel_id", "left").withColumn("rooms", F.coalesce("rooms", F.lit(0)).cast("long"))
    return out.select(
        "hotel_id",
        "night",
        "rooms_occupied",
        "rooms",
        F.try_divide(F.col("rooms_occupied").cast("double"), F.col("rooms")).alias("occupancy"),
    )


def arrivals_departures_daily(stays_with_hotel: DataFrame) -> DataFrame:
    """Room arrivals and departures per hotel and UTC day, in one pass.

    Each stay contributes an arrival event and a departure event; NULL
    times count nowhere.
    """
    events = F.array(
        F.struct(cal.utc_date(F.col("checking_time")).alias("day"), F.lit(1).alias("a"), F.lit(0).alias("d")),
        F.struct(cal.utc_date(F.col("true_chkout_time")).alias("day"), F.lit(0).alias("a"), F.lit(1).alias("d")),
    )
    flat = stays_with_hotel.select("hotel_id", F.inline(events)).where(F.col("day").isNotNull())
    return flat.groupBy("hotel_id", "day").agg(
        F.sum("a").cast("long").alias("arrivals"), F.sum("d").cast("long").alias("departures")
    )


def stay_length_histogram(stays_with_hotel: DataFrame) -> DataFrame:
    """Stays per (hotel, nights) and their share of the hotel's stays.

    The share window runs over the aggregated histogram, one partition per
    hotel with one row per distinct length.
    """
    both = stays_with_hotel.where(F.col("checking_time").isNotNull() & F.col("true_chkout_time").isNotNull())
    hist = both.groupBy(
        "hotel_id", cal.days_between(F.col("checking_time"), F.col("true_chkout_time")).cast("int").alias("nights")
    ).agg(F.count(F.lit(1)).alias("stays"))
    total = F.sum("stays").over(Window.partitionBy("hotel_id"))
    return hist.withColumn("share", F.col("stays") / total)


# DuckDB reference SQL over tables registered under their own names.

CHECKIN_STAYS_SQL = """
SELECT c.check_in_id, c.hotel_id, c.sum_fee, s.checkin_room_id, s.roominfo_id,
       s.checking_time, s.true_chkout_time, s.room_money
FROM check_in c JOIN stay s ON c.check_in_id = s.check_in_id
"""

_MARCH_2017_STAYS = """
WITH j AS (
  SELECT c.hotel_id, c.sum_fee, s.roominfo_id, s.checkin_room_id,
         CAST(timezone('UTC', s.checking_time) AS DATE) AS din,
         CAST(timezone('UTC', s.true_chkout_time) AS DATE) AS dout
  FROM check_in c JOIN stay s ON c.check_in_id = s.check_in_id
  WHERE s.checking_time IS NOT NULL AND s.true_chkout_time IS NOT NULL
    AND s.checking_time < TIMESTAMPTZ '2017-04-01 00:00:00+00'
    AND s.true_chkout_time >= TIMESTAMPTZ '2017-03-01 00:00:00+00'
), c AS (
  SELECT *, greatest(din, DATE '2017-03-01') AS lo, least(dout, DATE '2017-04-01') AS hi FROM j
), d AS (
  SELECT hotel_id, roominfo_id, checkin_room_id, sum_fee,
         CAST(date_diff('day', lo, hi) + CASE WHEN {extra} THEN 1 ELSE 0 END AS INTEGER) AS live_days
  FROM c
)
"""

STAY_LIVE_DAYS_SQL = (
    _MARCH_2017_STAYS.format(extra="day(lo) = day(hi)")
    + """
SELECT '201703' AS month, hotel_id, roominfo_id, checkin_room_id, sum_fee AS room_money,
       live_days, 31 AS month_days
FROM d
"""
)

STAY_LIVE_DAYS_STRICT_SQL = STAY_LIVE_DAYS_SQL.replace("day(lo) = day(hi)", "din = dout")

MONTHLY_OCCUPANCY_SQL = (
    _MARCH_2017_STAYS.format(extra="day(lo) = day(hi)")
    + """
SELECT '201703' AS month, hotel_id, roominfo_id,
       CAST(SUM(sum_fee) AS DECIMAL(22,2)) AS sum_money,
       CAST(SUM(live_days) AS BIGINT) AS sum_live_days,
       31 AS all_days,
       CAST(SUM(live_days) AS DOUBLE) / 31 AS live_rate
FROM d GROUP BY hotel_id, roominfo_id
"""
)

MONTHLY_OCCUPANCY_STRICT_SQL = MONTHLY_OCCUPANCY_SQL.replace("day(lo) = day(hi)", "din = dout")

STAYS_OVERLAPPING_MONTH_SQL = """
SELECT * FROM stay
WHERE checking_time IS NOT NULL AND true_chkout_time IS NOT NULL
  AND checking_time < TIMESTAMPTZ '2017-04-01 00:00:00+00'
  AND true_chkout_time >= TIMESTAMPTZ '2017-03-01 00:00:00+00'
"""

STAYS_WITHIN_MONTH_SQL = """
SELECT * FROM stay
WHERE checking_time >= TIMESTAMPTZ '2017-03-01 00:00:00+00'
  AND checking_time < TIMESTAMPTZ '2017-04-01 00:00:00+00'
  AND true_chkout_time >= TIMESTAMPTZ '2017-03-01 00:00:00+00'
  AND true_chkout_time < TIMESTAMPTZ '2017-04-01 00:00:00+00'
"""

STAY_DEDUP_SQL = "SELECT DISTINCT * FROM stay"

OPEN_STAYS_SQL = """
SELECT c.hotel_id, s.checkin_room_id, s.roominfo_id, s.checking_time,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2017-03-15 00:00:00+00') - epoch_us(s.checking_time)) / 3600000000.0) AS BIGINT)
         AS hours_in
FROM check_in c JOIN stay s ON c.check_in_id = s.check_in_id
WHERE s.checking_time <= TIMESTAMPTZ '2017-03-15 00:00:00+00'
  AND (s.true_chkout_time IS NULL OR s.true_chkout_time > TIMESTAMPTZ '2017-03-15 00:00:00+00')
"""

ARRIVALS_DEPARTURES_DAILY_SQL = """
WITH j AS (
  SELECT c.hotel_id, CAST(timezone('UTC', s.checking_time) AS DATE) AS din,
         CAST(timezone('UTC', s.true_chkout_time) AS DATE) AS dout
  FROM check_in c JOIN stay s ON c.check_in_id = s.check_in_id
), e AS (
  SELECT hotel_id, din AS day, 1 AS a, 0 AS d FROM j WHERE din IS NOT NULL
  UNION ALL
  SELECT hotel_id, dout AS day, 0 AS a, 1 AS d FROM j WHERE dout IS NOT NULL
)
SELECT hotel_id, day, CAST(SUM(a) AS BIGINT) AS arrivals, CAST(SUM(d) AS BIGINT) AS departures
FROM e GROUP BY hotel_id, day
"""

IN_HOUSE_DAILY_SQL = """
WITH j AS (
  SELECT c.hotel_id, s.roominfo_id, CAST(timezone('UTC', s.checking_time) AS DATE) AS din,
         CAST(timezone('UTC', s.true_chkout_time) AS DATE) AS dout
  FROM check_in c JOIN stay s ON c.check_in_id = s.check_in_id
  WHERE s.checking_time IS NOT NULL AND s.true_chkout_time IS NOT NULL
), n AS (
  SELECT hotel_id, roominfo_id, CAST(unnest(generate_series(din, dout - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS night
  FROM j WHERE dout > din
)
SELECT hotel_id, night, COUNT(DISTINCT roominfo_id) AS rooms_occupied, COUNT(*) AS stays
FROM n GROUP BY hotel_id, night
"""

STAY_LENGTH_HISTOGRAM_SQL = """
WITH j AS (
  SELECT c.hotel_id,
         CAST(date_diff('day', CAST(timezone('UTC', s.checking_time) AS DATE),
                        CAST(timezone('UTC', s.true_chkout_time) AS DATE)) AS INTEGER) AS nights
  FROM check_in c JOIN stay s ON c.check_in_id = s.check_in_id
  WHERE s.checking_time IS NOT NULL AND s.true_chkout_time IS NOT NULL
), h AS (SELECT hotel_id, nights, COUNT(*) AS stays FROM j GROUP BY hotel_id, nights)
SELECT hotel_id, nights, stays, stays / SUM(stays) OVER (PARTITION BY hotel_id) AS share FROM h
"""

_SERIES_BASE = """
WITH j AS (
  SELECT c.hotel_id, c.sum_fee, s.roominfo_id,
         CAST(timezone('UTC', s.checking_time) AS DATE) AS din,
         CAST(timezone('UTC', s.true_chkout_time) AS DATE) AS dout
  FROM check_in c JOIN stay s ON c.check_in_id = s.check_in_id
  WHERE s.checking_time IS NOT NULL AND s.true_chkout_time IS NOT NULL
), m AS (
  SELECT *, CAST(unnest(generate_series(date_trunc('month', din), date_trunc('month', dout), INTERVAL 1 MONTH)) AS DATE) AS m0
  FROM j WHERE date_trunc('month', dout) >= date_trunc('month', din)
), c AS (
  SELECT *, CAST(m0 + INTERVAL 1 MONTH AS DATE) AS m1 FROM m
), d AS (
  SELECT strftime(m0, '%Y%m') AS month, hotel_id, roominfo_id, sum_fee, date_diff('day', m0, m1) AS month_days,
         date_diff('day', greatest(din, m0), least(dout, m1))
           + CASE WHEN day(greatest(din, m0)) = day(least(dout, m1)) THEN 1 ELSE 0 END AS live_days
  FROM c
), occ AS (
  SELECT month, hotel_id, roominfo_id, CAST(SUM(sum_fee) AS DECIMAL(22,2)) AS sum_money,
         CAST(SUM(live_days) AS BIGINT) AS sum_live_days, CAST(MAX(month_days) AS INTEGER) AS all_days,
         CAST(SUM(live_days) AS DOUBLE) / MAX(month_days) AS live_rate
  FROM d GROUP BY month, hotel_id, roominfo_id
)
"""

OCCUPANCY_SERIES_SQL = _SERIES_BASE + "SELECT * FROM occ"

HOTEL_MONTHLY_OCCUPANCY_SQL = (
    _SERIES_BASE
    + """
, h AS (
  SELECT month, hotel_id, COUNT(DISTINCT roominfo_id) AS rooms_used,
         CAST(SUM(sum_money) AS DECIMAL(22,2)) AS sum_money, CAST(SUM(sum_live_days) AS BIGINT) AS sum_live_days,
         MAX(all_days) AS all_days
  FROM occ GROUP BY month, hotel_id
), r AS (SELECT hotel_id, COUNT(*) AS rooms FROM room_info GROUP BY hotel_id)
SELECT h.month, h.hotel_id, h.rooms_used, h.sum_money, h.sum_live_days, h.all_days,
       CAST(coalesce(r.rooms, 0) AS BIGINT) AS rooms,
       CASE WHEN coalesce(r.rooms, 0) = 0 THEN NULL
            ELSE CAST(h.sum_live_days AS DOUBLE) / (r.rooms * h.all_days) END AS live_rate
FROM h LEFT JOIN r ON h.hotel_id = r.hotel_id
"""
)

HOTEL_REVENUE_RANKING_SQL = (
    _MARCH_2017_STAYS.format(extra="day(lo) = day(hi)")
    + """
, h AS (
  SELECT hotel_id, CAST(SUM(sum_fee) AS DECIMAL(22,2)) AS sum_money, CAST(SUM(live_days) AS BIGINT) AS sum_live_days,
         COUNT(DISTINCT roominfo_id) AS rooms
  FROM d GROUP BY hotel_id
)
SELECT CAST(rank() OVER (ORDER BY sum_money DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       hotel_id, sum_money, sum_live_days, rooms
FROM h
"""
)

REVENUE_PER_AVAILABLE_ROOM_SQL = """
WITH j AS (
  SELECT c.hotel_id, CAST(s.room_money AS DOUBLE) AS price,
         CAST(timezone('UTC', s.checking_time) AS DATE) AS din,
         CAST(timezone('UTC', s.true_chkout_time) AS DATE) AS dout
  FROM check_in c JOIN (SELECT DISTINCT * FROM stay) s ON c.check_in_id = s.check_in_id
  WHERE s.checking_time IS NOT NULL AND s.true_chkout_time IS NOT NULL AND s.true_chkout_time >= s.checking_time
), m AS (
  SELECT *, CAST(unnest(generate_series(date_trunc('month', din),
                                        date_trunc('month', greatest(dout - INTERVAL 1 DAY, din)),
                                        INTERVAL 1 MONTH)) AS DATE) AS m0
  FROM j
), n AS (
  SELECT *, CAST(m0 + INTERVAL 1 MONTH AS DATE) AS m1, date_diff('day', din, dout) AS total FROM m
), p AS (
  SELECT strftime(m0, '%Y%m') AS month, hotel_id, date_diff('day', m0, m1) AS month_days,
         greatest(0, date_diff('day', greatest(din, m0), least(dout, m1))) AS inside, price, total
  FROM n
), h AS (
  SELECT month, hotel_id, CAST(SUM(inside) AS BIGINT) AS occupied_room_nights,
         SUM(price * CASE WHEN total = 0 THEN 1.0 ELSE inside / total END) AS room_revenue,
         MAX(month_days) AS month_days
  FROM p GROUP BY month, hotel_id
), r AS (SELECT hotel_id, COUNT(*) AS rooms FROM room_info GROUP BY hotel_id)
SELECT h.month, h.hotel_id, CAST(coalesce(r.rooms, 0) AS BIGINT) AS rooms,
       coalesce(r.rooms, 0) * h.month_days AS available_room_nights, h.occupied_room_nights, h.room_revenue,
       CAST(h.occupied_room_nights AS DOUBLE) / NULLIF(coalesce(r.rooms, 0) * h.month_days, 0) AS occupancy,
       h.room_revenue / NULLIF(h.occupied_room_nights, 0) AS adr,
       h.room_revenue / NULLIF(coalesce(r.rooms, 0) * h.month_days, 0) AS revpar
FROM h LEFT JOIN r ON h.hotel_id = r.hotel_id
"""

HOTEL_DAILY_OCCUPANCY_SQL = """
WITH j AS (
  SELECT c.hotel_id, s.roominfo_id, CAST(timezone('UTC', s.checking_time) AS DATE) AS din,
         CAST(timezone('UTC', s.true_chkout_time) AS DATE) AS dout
  FROM check_in c JOIN stay s ON c.check_in_id = s.check_in_id
  WHERE s.checking_time IS NOT NULL AND s.true_chkout_time IS NOT NULL
), n AS (
  SELECT hotel_id, roominfo_id, CAST(unnest(generate_series(din, dout - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS night
  FROM j WHERE dout > din
), a AS (
  SELECT hotel_id, night, COUNT(DISTINCT roominfo_id) AS rooms_occupied FROM n GROUP BY hotel_id, night
), r AS (SELECT hotel_id, COUNT(*) AS rooms FROM room_info GROUP BY hotel_id)
SELECT a.hotel_id, a.night, a.rooms_occupied, CAST(coalesce(r.rooms, 0) AS BIGINT) AS rooms,
       CAST(a.rooms_occupied AS DOUBLE) / NULLIF(coalesce(r.rooms, 0), 0) AS occupancy
FROM a LEFT JOIN r ON a.hotel_id = r.hotel_id
"""
