"""Forecast of occupied rooms from past stays and the reservations on hand."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.operators.dimensions import join_dimension
from roomledger.operators.stays import checkin_stays, in_house_daily

HORIZON_DAYS = 14
#: Earlier stretches of as many days that the weights are learned from.
PAST_STRETCHES = 12
#: Weeks that the usual occupancy of a weekday is averaged over.
PAST_WEEKS = 8
LONGEST_OPEN_DAYS = 14


def occupancy_forecast(
    check_in: DataFrame, stay: DataFrame, booked_room: DataFrame, room_plan: DataFrame, room_info: DataFrame, as_of: str
) -> DataFrame:
    """Expected occupied rooms per hotel for the nights from ``as_of`` on.

    Time is cut into stretches of 14 days that end at ``as_of``.  For a night,
    ``booked`` counts the rooms that were on the books when its stretch began,
    and ``usual`` averages the same weekday over eight earlier weeks.  How both
    weigh in the rooms really occupied is learned for each number of days ahead
    by least squares over the past stretches, then applied to the coming one.
    Only what was known at ``as_of`` is used: later arrivals, reservations,
    departures and cancellations change nothing.
    """
    today = F.lit(as_of).cast("date")
    now = today.cast("timestamp")
    ahead = F.pmod(F.datediff("night", today), F.lit(HORIZON_DAYS))
    first = F.date_sub(today, HORIZON_DAYS * PAST_STRETCHES)

    # guests still in the house have stayed up to now; stays open for longer were never closed in the books
    departed = F.when(F.col("true_chkout_time") < now, F.col("true_chkout_time"))
    recent = F.when(F.col("checking_time") >= F.date_sub(today, LONGEST_OPEN_DAYS), now)
    known = stay.where(F.col("checking_time") < now).withColumn("true_chkout_time", F.coalesce(departed, recent))
    nights = in_house_daily(checkin_stays(check_in, known)).select("hotel_id", "night", F.col("rooms_occupied").cast("double").alias("rooms"))
    nights = nights.where(F.col("night") >= F.date_sub(first, 7 * (PAST_WEEKS + 1)))

    plans = room_plan.where("planned_arrival is not null and planned_nights > 0")
    rooms = booked_room.select("bookedroom_id", "roominfo_id", "booktime", "bookvalid_flag", "disable_time").join(plans, "bookedroom_id")
    start = F.greatest("planned_arrival", first)
    end = F.least(F.expr("date_add(planned_arrival, planned_nights - 1)"), F.date_add(today, HORIZON_DAYS - 1))
    spread = join_dimension(rooms, room_info.select("roominfo_id", "hotel_id"), "roominfo_id", "inner").where(start <= end)
    spread = spread.withColumn("night", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))))
    begins = F.date_sub("night", ahead).cast("timestamp")
    valid = F.col("bookvalid_flag").isNull() | (F.col("bookvalid_flag") != 0) | (F.col("disable_time") >= begins)
    booked = spread.where((F.col("booktime") < begins) & valid).groupBy("hotel_id", "night").agg(F.count(F.lit(1)).cast("double").alias("booked"))

    # one row per hotel and night from here on
    weeks = F.array(*(F.lit(7 * w) for w in range(2, PAST_WEEKS + 2)))
    usual = nights.select("hotel_id", F.expr("rooms").alias("past"), "night", F.explode(weeks).alias("later")).withColumn("night", F.expr("date_add(night, later)"))
    usual = usual.groupBy("hotel_id", "night").agg((F.sum("past") / PAST_WEEKS).alias("usual"))
    calendar = F.sequence(first, F.date_add(today, HORIZON_DAYS - 1), F.expr("INTERVAL 1 DAY"))
    grid = room_info.select("hotel_id").distinct().withColumn("night", F.explode(calendar))
    rows = reduce(lambda a, b: a.join(b, ["hotel_id", "night"], "left"), (nights, booked, usual), grid).fillna(0.0)

    past = F.col("night") < today
    same = Window.partitionBy("ahead")
    total = lambda a, b: F.sum(F.when(past, F.col(a) * F.col(b))).over(same)
    bb, bu, uu, br, ur = (total(*x) for x in (("booked", "booked"), ("booked", "usual"), ("usual", "usual"), ("booked", "rooms"), ("usual", "rooms")))
    solved = (
        rows.withColumn("ahead", ahead)
        .select("*", bb.alias("bb"), bu.alias("bu"), uu.alias("uu"), br.alias("br"), ur.alias("ur"))
        .where(~past)
        .withColumn("det", (F.col("bb") + 1) * (F.col("uu") + 1) - F.col("bu") * F.col("bu"))  # 1: defined without any past
    )
    weigh = F.expr("(br * (uu + 1) - ur * bu) / det * booked + (ur * (bb + 1) - br * bu) / det * usual")
    return solved.select("hotel_id", "night", F.greatest(F.lit(0.0), weigh).alias("expected_rooms"))
