"""How long reservations last before they are cancelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions import calendar as cal
from roomledger.operators.dimensions import join_dimension, left_join_known


def reservation_survival(booked_room: DataFrame, stay: DataFrame, room_info: DataFrame) -> DataFrame:
    """The share of each hotel's reservations still valid so many days after booking.

    A product-limit estimate: a reservation is at risk until it is cancelled,
    the guest arrives, or the records end (at their latest booking or
    cancellation).  So recent and used reservations count for as long as they
    could have been cancelled, and don't pass for ones that lasted for ever.

    Returns a row for each ``hotel_id`` and ``day`` (whole days after booking)
    with a cancellation: ``at_risk``, ``cancelled`` and ``still_valid``, which
    holds until the hotel's next row.  Reservations without a booking time are
    left out, and so are cancelled ones without a time after it.
    """
    latest = booked_room.agg(F.unix_micros(F.greatest(F.max("booktime"), F.max("disable_time")))).first()[0]
    ends = F.timestamp_micros(F.lit(latest).cast("long"))
    arrivals = stay.groupBy("checkin_room_id").agg(F.min("checking_time").alias("arrival"))
    is_cancelled = F.coalesce(F.col("bookvalid_flag") == 0, F.lit(False))
    until = F.when(is_cancelled, F.col("disable_time")).otherwise(F.greatest("booktime", F.least("arrival", ends)))
    day = cal.trunc_div(F.unix_micros(until) - F.unix_micros("booktime"), cal.MICROS_PER_DAY)
    observed = left_join_known(booked_room, arrivals, "checkin_room_id").where(until >= F.col("booktime"))
    with_hotel = join_dimension(observed, room_info.select("roominfo_id", "hotel_id"), "roominfo_id", "left")
    per_day = with_hotel.groupBy("hotel_id", day.alias("day")).agg(F.count("*").alias("ended"), F.count_if(is_cancelled).alias("cancelled"))
    later = Window.partitionBy("hotel_id").orderBy(F.desc("day"))
    so_far = Window.partitionBy("hotel_id").orderBy("day")
    left = 1 - F.col("cancelled") / F.col("at_risk")
    share = F.when(F.min(left).over(so_far) == 0, 0.0).otherwise(F.exp(F.sum(F.ln(left)).over(so_far)))
    at_risk = per_day.withColumn("at_risk", F.sum("ended").over(later)).where("cancelled > 0")
    return at_risk.select("hotel_id", "day", "at_risk", "cancelled", share.alias("still_valid"))


RESERVATION_SURVIVAL_SQL = """
WITH a AS (SELECT checkin_room_id, min(checking_time) AS arrival FROM stay GROUP BY 1),
e AS (SELECT greatest(max(booktime), max(disable_time)) AS ends FROM booked_room),
o AS (
  SELECT ri.hotel_id, br.booktime, coalesce(br.bookvalid_flag = 0, false) AS gone,
         CASE WHEN br.bookvalid_flag = 0 THEN br.disable_time
              ELSE greatest(br.booktime, least(a.arrival, e.ends)) END AS until
  FROM booked_room br CROSS JOIN e
  LEFT JOIN a ON br.checkin_room_id = a.checkin_room_id
  LEFT JOIN room_info ri ON br.roominfo_id = ri.roominfo_id
), d AS (
  SELECT hotel_id, (epoch_us(until) - epoch_us(booktime)) // 86400000000 AS day,
         count(*) AS ended, count(*) FILTER (gone) AS cancelled
  FROM o WHERE booktime IS NOT NULL AND until >= booktime GROUP BY 1, 2
), r AS (
  SELECT *, CAST(sum(ended) OVER (PARTITION BY hotel_id ORDER BY day DESC) AS BIGINT) AS at_risk FROM d
)
SELECT hotel_id, day, at_risk, cancelled,
       product(1 - cancelled / at_risk) OVER (PARTITION BY hotel_id ORDER BY day) AS still_valid
FROM r WHERE cancelled > 0
"""
