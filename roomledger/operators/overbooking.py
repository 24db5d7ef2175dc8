"""How many rooms a hotel can still sell, as some reservations will not be used."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from roomledger.operators.bookings import on_the_books
from roomledger.operators.dimensions import join_dimension

NIGHTS = 14
HISTORY_DAYS = 365
CERTAINTY = 0.99


def used_distribution(chances: list[float], rooms: list[int]) -> np.ndarray:
    """The probability of each number of rooms used, where ``rooms[i]`` rooms have ``chances[i]`` each."""
    out = np.ones(1)
    for chance, count in zip(chances, rooms):
        for _ in range(int(count)):
            out = np.convolve(out, (1 - chance, chance))
    return out


@F.pandas_udf(LongType())
def most_used(chances: pd.Series, rooms: pd.Series) -> pd.Series:
    """The smallest number that the rooms used don't exceed with :data:`CERTAINTY`."""
    # sums of exact probabilities may fall short of a bound that they meet by a rounding error
    least = [int(np.argmax(np.cumsum(used_distribution(c, n)) >= CERTAINTY - 1e-12)) for c, n in zip(chances, rooms)]
    return pd.Series(least, dtype="int64")


def used_shares(booked_room: DataFrame, room_plan: DataFrame, as_of: str, days: int = NIGHTS) -> DataFrame:
    """``lead`` (0 to ``days`` - 1) and ``chance``: the share of rooms used among those on the books so long before arrival.

    It counts the arrivals planned in the year before ``as_of``, in one pass; with none the chance is 1.
    """
    last = date.fromisoformat(as_of)
    planned = F.col("planned_arrival").between(F.lit(last - timedelta(HISTORY_DAYS)), F.lit(last - timedelta(1)))
    past = booked_room.join(room_plan.where(planned).select("bookedroom_id", "planned_arrival"), "bookedroom_id")
    held = [on_the_books(F.date_sub("planned_arrival", lead).cast("timestamp")) for lead in range(days)]
    share = [F.struct(F.lit(i).alias("lead"), F.coalesce(F.try_divide(F.count_if(h & F.col("checkin_room_id").isNotNull()), F.count_if(h)), F.lit(1.0)).alias("chance")) for i, h in enumerate(held)]
    return past.agg(F.array(*share).alias("shares")).select(F.inline("shares"))


def overbooking_limits(booked_room: DataFrame, room_plan: DataFrame, room_info: DataFrame, as_of: str) -> DataFrame:
    """Rooms left to sell per hotel for each of the next :data:`NIGHTS` nights.

    A room on the books at midnight UTC of ``as_of`` is used by chance, independently of
    others: as often as past ones that were on the books as long before their arrival.
    If its arrival was planned earlier, it is known whether it was used.  ``used_99`` is
    the number of rooms that the used ones exceed in one of a hundred cases at most, by
    their exact distribution, and ``rooms_left`` what remains beyond it.
    """
    first = date.fromisoformat(as_of)
    start, end = F.greatest("planned_arrival", F.lit(first)), F.least(F.expr("date_add(planned_arrival, planned_nights - 1)"), F.lit(first + timedelta(NIGHTS - 1)))
    planned = room_plan.where("planned_arrival is not null and planned_nights > 0").where(start <= end)
    held = booked_room.where(on_the_books(F.lit(as_of).cast("timestamp"))).join(planned, "bookedroom_id")
    hotels = join_dimension(held, room_info.select("roominfo_id", "hotel_id"), "roominfo_id", "inner")
    lead = F.datediff("planned_arrival", F.lit(first))
    known = F.when(lead < 0, F.col("checkin_room_id").isNotNull().cast("double"))
    nights = hotels.select("hotel_id", known.alias("known"), F.greatest(lead, F.lit(-1)).alias("lead"), F.explode(F.sequence(start, end)).alias("night"))
    # few different chances for each night, so their rooms are counted before anything is gathered
    groups = nights.groupBy("hotel_id", "night", "known", "lead").agg(F.count(F.lit(1)).alias("n"))
    chances = groups.join(used_shares(booked_room, room_plan, as_of), "lead", "left").withColumn("chance", F.coalesce("known", "chance"))
    sums = chances.groupBy("hotel_id", "night").agg(
        F.sum("n").alias("reserved"), F.sum(F.col("n") * F.col("chance")).alias("expected_used"), F.collect_list("chance").alias("chances"), F.collect_list("n").alias("counts")
    )
    sums = sums.select("hotel_id", "night", "reserved", "expected_used", most_used("chances", "counts").alias("used_99"))
    days = F.explode(F.sequence(F.lit(first), F.lit(first + timedelta(NIGHTS - 1))))
    all_nights = room_info.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms")).withColumn("night", days)
    found = all_nights.join(sums, ["hotel_id", "night"], "left").fillna(0, ["reserved", "expected_used", "used_99"])
    return found.select("hotel_id", "night", "rooms", "reserved", "expected_used", "used_99", (F.col("rooms") - F.col("used_99")).alias("rooms_left"))
