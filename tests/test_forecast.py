"""The occupancy forecast against what happened, and against later knowledge."""

import datetime as dt

from pyspark.sql import functions as F

from roomledger.operators import forecast, stays
from roomledger.plans import reports
from roomledger.sources.operational import Sources
from support import data_dir

AS_OF = "2018-06-01"


def test_beats_repeating_the_nights_of_four_weeks_ago(spark):
    t = Sources(spark, data_dir("sf0.1"))
    real = {(r.hotel_id, r.night): r.rooms_occupied for r in stays.in_house_daily(stays.checkin_stays(t.check_in, t.stay)).collect()}
    rows = reports.occupancy_forecast(spark, data_dir("sf0.1"), AS_OF).collect()
    hotels = t.room_info.select("hotel_id").distinct().count()
    assert len(rows) == 14 * hotels and all(r.expected_rooms >= 0 for r in rows)
    error = sum((r.expected_rooms - real.get((r.hotel_id, r.night), 0)) ** 2 for r in rows)
    naive = sum((real.get((r.hotel_id, r.night - dt.timedelta(28)), 0) - real.get((r.hotel_id, r.night), 0)) ** 2 for r in rows)
    assert error <= 0.4 * naive


def test_later_knowledge_changes_nothing(spark):
    t = Sources(spark, data_dir("odd"))
    now = F.lit(AS_OF).cast("timestamp")
    stay = t.stay.where(F.col("checking_time") < now)
    stay = stay.withColumn("true_chkout_time", F.when(F.col("true_chkout_time") < now, F.col("true_chkout_time")))
    booked = t.booked_room.where(F.col("booktime") < now)
    full = forecast.occupancy_forecast(t.check_in, t.stay, t.booked_room, t.room_plan, t.room_info, AS_OF)
    then = forecast.occupancy_forecast(t.check_in, stay, booked, t.room_plan, t.room_info, AS_OF)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, then.collect()))
