"""Room revenue reports for one month: per room, per room type, per hotel.

The month's nights and bookings are aggregated per room *before* they meet
the stay history, so the join's small side is bounded by the number of
rooms, and adaptive execution can broadcast it after measuring it.

Long-standing semantics kept on purpose (documented per function):

* the room report joins each room's month figures to **every stay the room
  has ever had** (``grain="stay"``), so roll-ups multiply nights and list
  revenue by that count; ``grain="room"`` first sums the bills per room;
* rolled-up occupancy is not divided by the room count and may exceed 1;
* booked nights count booked-room rows, whatever their flag or length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions import calendar as cal
from roomledger.operators.stays import stays_within_month


def bookings_within_month(booked_room: DataFrame, month: str) -> DataFrame:
    """Booked rooms booked in [m0, m1); cancelled rows stay in."""
    m0, m1 = cal.month_range(month)
    return booked_room.where(
        (F.col("booktime") >= cal.utc_instant(m0)) & (F.col("booktime") < cal.utc_instant(m1))
    )


def room_nights(stay: DataFrame, month: str) -> DataFrame:
    """Lowest price and nights stayed per room, over stays inside the month.

    A same-day stay adds 0 nights; a reversed stay subtracts.
    """
    inside = stays_within_month(stay, month)
    return inside.groupBy("roominfo_id").agg(
        F.min("room_money").alias("room_price"),
        F.sum(cal.days_between(F.col("checking_time"), F.col("true_chkout_time"))).cast("long").alias("stayed_nights"),
    )


def room_bookings(booked_room: DataFrame, month: str) -> DataFrame:
    """Booked-room rows per room in the month, reported as booked nights."""
    return bookings_within_month(booked_room, month).groupBy("roominfo_id").agg(
        F.count(F.lit(1)).alias("booked_nights")
    )


def _month_rooms(stay: DataFrame, booked_room: DataFrame, month: str) -> DataFrame:
    """Rooms with both stays and bookings in the month, with their figures
    (one row per room, so at most the size of the room list)."""
    return room_nights(stay, month).join(room_bookings(booked_room, month), "roominfo_id")


def _stays_of(stay: DataFrame, check_in: DataFrame, rooms: DataFrame) -> DataFrame:
    """All-time check-in stays of the given rooms.

    The stays are narrowed to the month's rooms first (a join against a
    side bounded by the room count, which adaptive execution broadcasts
    once measured), and only those stays meet ``check_in``.
    """
    narrowed = stay.select("check_in_id", "checkin_room_id", "roominfo_id").join(rooms, "roominfo_id")
    return check_in.select("check_in_id", "hotel_id", "sum_fee").join(narrowed, "check_in_id")


def room_activity(stay: DataFrame, booked_room: DataFrame, check_in: DataFrame, month: str) -> DataFrame:
    """A room's month nights and bookings joined to all its check-in stays.

    Rooms need both a stay and a booking in the month; each such room gets
    one row per stay it has ever had (no date filter on that side).
    """
    history = _stays_of(stay, check_in, _month_rooms(stay, booked_room, month))
    return history.select(
        "hotel_id", "sum_fee", "checkin_room_id", "roominfo_id", "booked_nights", "stayed_nights", "room_price"
    )


def room_report(
    stay: DataFrame, booked_room: DataFrame, check_in: DataFrame, month: str, grain: str = "stay"
) -> DataFrame:
    """Booked and stayed nights, occupancy, list and actual revenue per room.

    ``grain="stay"`` (default): one row per all-time stay of each room with
    stays and bookings in the month; ``actual_revenue`` uses that stay's
    check-in bill.  ``grain="room"``: one row per (hotel, room) with the
    bills of all the room's stays in that hotel summed first.
    """
    days = cal.month_days(month)
    if grain == "stay":
        base = room_activity(stay, booked_room, check_in, month).withColumnRenamed("sum_fee", "fee")
    elif grain == "room":
        per_room = _month_rooms(stay, booked_room, month)
        fees = (
            _stays_of(stay, check_in, per_room.select("roominfo_id"))
            .groupBy("hotel_id", "roominfo_id")
            .agg(F.sum("sum_fee").cast("decimal(22,2)").alias("fee"))
        )
        base = fees.join(per_room, "roominfo_id")
    else:
        raise ValueError("grain must be 'stay' or 'room'")
    return base.select(
        "hotel_id",
        "roominfo_id",
        "booked_nights",
        "stayed_nights",
        (F.col("stayed_nights") / F.lit(days)).alias("occupancy"),
        "room_price",
        (F.col("room_price") * F.col("stayed_nights")).alias("list_revenue"),
        (F.col("fee") * F.col("stayed_nights")).alias("actual_revenue"),
    )


def room_type_lookup(report: DataFrame, room_info: DataFrame) -> DataFrame:
    """Add each room's type; report rows for rooms missing from room_info drop."""
    types = room_info.select("roominfo_id", "room_type_id")
    return report.join(types, "roominfo_id").select(
        "hotel_id",
        "roominfo_id",
        "room_type_id",
        "booked_nights",
        "stayed_nights",
        "occupancy",
        "room_price",
        "list_revenue",
        "actual_revenue",
    )


def _rollup_aggs(days: int) -> list[F.Column]:
    return [
        F.countDistinct("roominfo_id").alias("rooms"),
        F.sum("booked_nights").cast("long").alias("booked_nights"),
        F.sum("stayed_nights").cast("long").alias("stayed_nights"),
        (F.sum("stayed_nights") / F.lit(days)).alias("occupancy"),
        F.min("room_price").alias("room_price"),
        F.sum("list_revenue").cast("decimal(38,2)").alias("list_revenue"),
        F.sum("actual_revenue").cast("decimal(38,2)").alias("actual_revenue"),
    ]


def room_type_report(typed_report: DataFrame, month: str) -> DataFrame:
    """Roll the typed room report up to (hotel, room type); NULL type is a group."""
    return typed_report.groupBy("hotel_id", "room_type_id").agg(*_rollup_aggs(cal.month_days(month)))


def hotel_report(typed_report: DataFrame, month: str) -> DataFrame:
    """Roll the typed room report up to hotel, with distinct room types."""
    aggs = _rollup_aggs(cal.month_days(month))
    return typed_report.groupBy("hotel_id").agg(F.countDistinct("room_type_id").alias("room_types"), *aggs)


_MONTH_CTES = """
WITH sw AS (
  SELECT * FROM stay
  WHERE checking_time >= TIMESTAMPTZ '2017-03-01 00:00:00+00' AND checking_time < TIMESTAMPTZ '2017-04-01 00:00:00+00'
    AND true_chkout_time >= TIMESTAMPTZ '2017-03-01 00:00:00+00' AND true_chkout_time < TIMESTAMPTZ '2017-04-01 00:00:00+00'
), a AS (
  SELECT roominfo_id, MIN(room_money) AS room_price,
         CAST(SUM(date_diff('day', CAST(timezone('UTC', checking_time) AS DATE),
                                   CAST(timezone('UTC', true_chkout_time) AS DATE))) AS BIGINT) AS stayed_nights
  FROM sw GROUP BY roominfo_id
), b AS (
  SELECT roominfo_id, COUNT(*) AS booked_nights FROM booked_room
  WHERE booktime >= TIMESTAMPTZ '2017-03-01 00:00:00+00' AND booktime < TIMESTAMPTZ '2017-04-01 00:00:00+00'
  GROUP BY roominfo_id
), ra AS (
  SELECT c.hotel_id, c.sum_fee, s.checkin_room_id, s.roominfo_id, b.booked_nights, a.stayed_nights, a.room_price
  FROM check_in c JOIN stay s ON c.check_in_id = s.check_in_id
  JOIN a ON s.roominfo_id = a.roominfo_id JOIN b ON s.roominfo_id = b.roominfo_id
), rr AS (
  SELECT hotel_id, roominfo_id, booked_nights, stayed_nights, stayed_nights / 31.0 AS occupancy, room_price,
         CAST(room_price * stayed_nights AS DECIMAL(33,2)) AS list_revenue,
         CAST(sum_fee * stayed_nights AS DECIMAL(33,2)) AS actual_revenue
  FROM ra
), rt AS (
  SELECT rr.hotel_id, rr.roominfo_id, ri.room_type_id, rr.booked_nights, rr.stayed_nights, rr.occupancy,
         rr.room_price, rr.list_revenue, rr.actual_revenue
  FROM rr JOIN room_info ri ON rr.roominfo_id = ri.roominfo_id
)
"""

BOOKINGS_WITHIN_MONTH_SQL = """
SELECT * FROM booked_room
WHERE booktime >= TIMESTAMPTZ '2017-03-01 00:00:00+00' AND booktime < TIMESTAMPTZ '2017-04-01 00:00:00+00'
"""

ROOM_NIGHTS_SQL = _MONTH_CTES + "SELECT * FROM a"
ROOM_BOOKINGS_SQL = _MONTH_CTES + "SELECT * FROM b"
ROOM_ACTIVITY_SQL = _MONTH_CTES + "SELECT * FROM ra"
ROOM_REPORT_SQL = _MONTH_CTES + "SELECT * FROM rr"
ROOM_TYPE_LOOKUP_SQL = _MONTH_CTES + "SELECT * FROM rt"

ROOM_REPORT_BY_ROOM_SQL = (
    _MONTH_CTES
    + """
, f AS (
  SELECT c.hotel_id, s.roominfo_id, CAST(SUM(c.sum_fee) AS DECIMAL(22,2)) AS fee
  FROM check_in c JOIN stay s ON c.check_in_id = s.check_in_id GROUP BY 1, 2
)
SELECT f.hotel_id, f.roominfo_id, b.booked_nights, a.stayed_nights, a.stayed_nights / 31.0 AS occupancy,
       a.room_price, CAST(a.room_price * a.stayed_nights AS DECIMAL(33,2)) AS list_revenue,
       CAST(f.fee * a.stayed_nights AS DECIMAL(38,2)) AS actual_revenue
FROM f JOIN a ON f.roominfo_id = a.roominfo_id JOIN b ON f.roominfo_id = b.roominfo_id
"""
)

_ROLLUP = """
  COUNT(DISTINCT roominfo_id) AS rooms, CAST(SUM(booked_nights) AS BIGINT) AS booked_nights,
  CAST(SUM(stayed_nights) AS BIGINT) AS stayed_nights, SUM(stayed_nights) / 31.0 AS occupancy,
  MIN(room_price) AS room_price, CAST(SUM(list_revenue) AS DECIMAL(38,2)) AS list_revenue,
  CAST(SUM(actual_revenue) AS DECIMAL(38,2)) AS actual_revenue
"""

ROOM_TYPE_REPORT_SQL = _MONTH_CTES + f"SELECT hotel_id, room_type_id, {_ROLLUP} FROM rt GROUP BY 1, 2"
HOTEL_REPORT_SQL = (
    _MONTH_CTES + f"SELECT hotel_id, COUNT(DISTINCT room_type_id) AS room_types, {_ROLLUP} FROM rt GROUP BY 1"
)
