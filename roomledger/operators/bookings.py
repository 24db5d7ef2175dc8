"""Reservations: no-shows, cancellations, conversion into stays, lead times,
bill quantiles and a cancellation-risk model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions import calendar as cal
from roomledger.operators.dimensions import join_dimension, left_join_known


def _room_hotel(room_info: DataFrame) -> DataFrame:
    return room_info.select("roominfo_id", "hotel_id")


def no_show_bookings(booking: DataFrame, booked_room: DataFrame, check_in: DataFrame) -> DataFrame:
    """Bookings that hold at least one valid room but never checked in.

    Booked rooms are aggregated per booking first, then the bookings
    without any check-in are kept with an anti join on ``booking_id``.
    """
    per_booking = booked_room.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("rooms_booked"),
        F.count_if(F.col("bookvalid_flag") == 1).alias("valid_rooms"),
        F.sum(F.when(F.col("bookvalid_flag") == 1, F.col("room_money"))).cast("decimal(22,2)").alias("quoted"),
    ).where(F.col("valid_rooms") >= 1)
    checked_in = check_in.select("booking_id").where(F.col("booking_id").isNotNull())
    never = booking.select("booking_id", "customer_id", "booking_time").join(checked_in, "booking_id", "left_anti")
    return never.join(per_booking, "booking_id").select(
        "booking_id", "customer_id", "booking_time", "rooms_booked", "valid_rooms", "quoted"
    )


def _reason(c: F.Column) -> F.Column:
    cleaned = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(cleaned == "", None).otherwise(cleaned)


def cancellation_report(booked_room: DataFrame, room_info: DataFrame) -> DataFrame:
    """Cancelled reservations per booking month, hotel and cleaned reason.

    ``hours_to_cancel`` averages the hours from booking to cancellation over
    rows that record a cancellation time.
    """
    cancelled = booked_room.where(F.col("bookvalid_flag") == 0)
    with_hotel = join_dimension(cancelled, _room_hotel(room_info), "roominfo_id", "left")
    hours = (F.unix_micros("disable_time") - F.unix_micros("booktime")) / F.lit(float(cal.MICROS_PER_HOUR))
    return with_hotel.groupBy(
        cal.yyyymm(F.col("booktime")).alias("month"), "hotel_id", _reason(F.col("disable_reason")).alias("reason")
    ).agg(
        F.count(F.lit(1)).alias("cancelled_rooms"),
        F.sum("room_money").cast("decimal(22,2)").alias("quoted"),
        F.avg(hours).alias("hours_to_cancel"),
    )


def booking_conversion(booked_room: DataFrame, stay: DataFrame, room_info: DataFrame) -> DataFrame:
    """Reserved rooms, cancellations and rooms that became stays, per hotel and
    booking month.  A reservation counts as stayed once, however often its
    stay row repeats (the stay ids are de-duplicated before the join)."""
    used = stay.select("checkin_room_id").distinct().withColumn("_used", F.lit(1))
    linked = left_join_known(booked_room, used, "checkin_room_id")
    with_hotel = join_dimension(linked, _room_hotel(room_info), "roominfo_id", "left")
    out = with_hotel.groupBy("hotel_id", cal.yyyymm(F.col("booktime")).alias("month")).agg(
        F.count(F.lit(1)).alias("booked_rooms"),
        F.count_if(F.col("bookvalid_flag") == 0).alias("cancelled"),
        F.count("_used").alias("stayed"),
    )
    return out.withColumn("conversion", F.col("stayed") / F.col("booked_rooms"))


def booking_lead_time(booked_room: DataFrame, stay: DataFrame) -> DataFrame:
    """Hours and days between booking and arrival for each used reservation.

    Truncated toward zero; negative when booked after arrival.
    """
    br = booked_room.select("bookedroom_id", "checkin_room_id", "booktime").where(
        F.col("checkin_room_id").isNotNull() & F.col("booktime").isNotNull()
    )
    st = stay.select("checkin_room_id", "checking_time").where(F.col("checking_time").isNotNull())
    pairs = br.join(st, "checkin_room_id")
    micros = F.unix_micros("checking_time") - F.unix_micros("booktime")
    return pairs.select(
        "bookedroom_id",
        "checkin_room_id",
        "booktime",
        "checking_time",
        cal.trunc_div(micros, cal.MICROS_PER_HOUR).alias("lead_hours"),
        cal.trunc_div(micros, cal.MICROS_PER_DAY).alias("lead_days"),
    )


def on_the_books(at: F.Column) -> F.Column:
    """Whether a booked room had been booked by a time and wasn't yet cancelled."""
    valid = F.col("bookvalid_flag").isNull() | (F.col("bookvalid_flag") != 0) | F.coalesce(F.col("disable_time") >= at, F.lit(False))
    return (F.col("booktime") < at) & valid


def booking_pace(
    booked_room: DataFrame,
    room_plan: DataFrame,
    room_info: DataFrame,
    first_night: str = "2016-01-01",
    last_night: str = "2018-12-31",
    lead_days: Sequence[int] = (0, 7, 14, 28, 56),
) -> DataFrame:
    """Rooms on the books per hotel and stay night, seen some days ahead.

    A planned night counts at midnight UTC so many days before it if the room
    had been booked by then and wasn't yet cancelled.  Plans are clipped to the
    nights asked for before they are spread out, and each task sums up its rows
    before they are shuffled.
    """
    planned = room_plan.where("planned_arrival is not null and planned_nights > 0")
    from_, to = (F.lit(d).cast("date") for d in (first_night, last_night))
    start = F.greatest("planned_arrival", from_)
    end = F.least(F.expr("date_add(planned_arrival, planned_nights - 1)"), to)
    rooms = booked_room.select("bookedroom_id", "roominfo_id", "booktime", "bookvalid_flag", "disable_time").join(planned, "bookedroom_id")
    nights = join_dimension(rooms, _room_hotel(room_info), "roominfo_id", "left").where(start <= end)
    seen = nights.withColumn("night", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY")))).withColumn("lead_days", F.explode(F.array(*map(F.lit, lead_days))))
    at = F.expr("date_sub(night, lead_days)").cast("timestamp")
    return seen.where(on_the_books(at)).groupBy("hotel_id", "night", "lead_days").agg(F.count(F.lit(1)).alias("rooms_on_books"))


def fee_quantiles(check_in: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of check-in bills per hotel.

    ``percentile_approx`` keeps a bounded-size summary per group and merges
    them map-side; each answer is an actual bill whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    fees = check_in.where(F.col("sum_fee").isNotNull())
    q = F.percentile_approx("sum_fee", [0.25, 0.5, 0.75], accuracy)
    out = fees.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("fees"), q.alias("q"))
    return out.select(
        "hotel_id",
        "fees",
        F.col("q")[0].cast("decimal(12,2)").alias("p25"),
        F.col("q")[1].cast("decimal(12,2)").alias("p50"),
        F.col("q")[2].cast("decimal(12,2)").alias("p75"),
    )


def cancellation_features(booked_room: DataFrame, booking: DataFrame, room_info: DataFrame) -> DataFrame:
    """Per booked room: the label (cancelled or used, NULL while open) and
    the features known when the room was booked."""
    arrive = F.when(F.col("arrive_date").rlike(r"^[0-9]{8}$"), F.try_to_timestamp("arrive_date", F.lit("yyyyMMdd")))
    bk = booking.select(
        "booking_id",
        arrive.alias("arrive_ts"),
        F.col("customer_id").isNull().cast("double").alias("no_guest"),
    )
    rooms_per_booking = booked_room.groupBy("booking_id").agg(F.count(F.lit(1)).alias("rooms_in_booking"))
    base = booked_room.join(bk, "booking_id", "left").join(rooms_per_booking, "booking_id", "left")
    base = join_dimension(base, room_info.select("roominfo_id", "hotel_id", "room_type_id"), "roominfo_id", "left")
    lead = (F.unix_micros("arrive_ts") - F.unix_micros("booktime")) / F.lit(float(cal.MICROS_PER_DAY))
    label = F.when(F.col("bookvalid_flag") == 0, 1.0).when(F.col("checkin_room_id").isNotNull(), 0.0)
    money = F.coalesce(F.col("room_money").cast("double"), F.lit(0.0))
    return base.select(
        "bookedroom_id",
        "booking_id",
        "hotel_id",
        "arrive_ts",
        label.alias("label"),
        F.coalesce(F.col("livetype"), F.lit("unknown")).alias("livetype"),
        F.coalesce(F.col("hotel_id").cast("string"), F.lit("unknown")).alias("hotel"),
        F.coalesce(F.col("room_type_id").cast("string"), F.lit("unknown")).alias("room_type"),
        F.log1p(F.greatest(money, F.lit(0.0))).alias("log_money"),
        F.col("paymoney").isNull().cast("double").alias("no_deposit"),
        F.coalesce(F.try_divide(F.col("paymoney").cast("double"), money), F.lit(0.0)).alias("deposit_share"),
        F.coalesce(lead, F.lit(0.0)).alias("lead_days"),
        F.col("arrive_ts").isNull().cast("double").alias("no_arrival"),
        F.col("roominfo_id").isNull().cast("double").alias("unassigned"),
        F.coalesce(F.col("rooms_in_booking").cast("double"), F.lit(1.0)).alias("rooms_in_booking"),
        F.hour("booktime").cast("double").alias("book_hour"),
        F.dayofweek("booktime").cast("double").alias("book_weekday"),
        F.coalesce(F.col("no_guest"), F.lit(1.0)).alias("no_guest"),
    )


NUMERIC_FEATURES = (
    "log_money",
    "no_deposit",
    "deposit_share",
    "lead_days",
    "no_arrival",
    "unassigned",
    "rooms_in_booking",
    "book_hour",
    "book_weekday",
    "no_guest",
)
CATEGORICAL_FEATURES = ("livetype", "hotel", "room_type")


def cancellation_pipeline(reg_param: float = 0.01, max_iter: int = 50):
    """Spark ML pipeline: one-hot categories + scaled numbers -> logistic regression."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    idx = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES
    ]
    ohe = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    assemble = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, *[f"{c}_vec" for c in CATEGORICAL_FEATURES]], outputCol="features"
    )
    lr = LogisticRegression(labelCol="label", featuresCol="features", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[*idx, ohe, assemble, lr])


def cancellation_model(booked_room: DataFrame, booking: DataFrame, room_info: DataFrame):
    """Train on resolved reservations (cancelled = 1, used by a stay = 0).

    Returns ``(fitted_pipeline, features)``; training is distributed by
    Spark ML (one pass per optimizer iteration over the cached features).
    """
    features = cancellation_features(booked_room, booking, room_info)
    resolved = features.where(F.col("label").isNotNull()).cache()
    model = cancellation_pipeline().fit(resolved)
    resolved.unpersist()
    return model, features


def open_reservations(features: DataFrame, as_of: str | None = None) -> DataFrame:
    """Reservations not cancelled, not yet used by a stay and, given ``as_of``,
    due on that day or later (or without a readable arrival date)."""
    still = features.where(F.col("label").isNull())
    if as_of is None:
        return still
    return still.where(F.col("arrive_ts").isNull() | (F.to_date("arrive_ts") >= F.lit(as_of).cast("date")))


def score_open_reservations(model, features: DataFrame, as_of: str | None = None) -> DataFrame:
    """Cancellation probability of each of the :func:`open_reservations`."""
    from pyspark.ml.functions import vector_to_array

    open_rows = open_reservations(features, as_of)
    scored = model.transform(open_rows)
    return scored.select(
        "bookedroom_id",
        "booking_id",
        "hotel_id",
        vector_to_array("probability")[1].alias("cancel_probability"),
    )


NO_SHOW_BOOKINGS_SQL = """
WITH pb AS (
  SELECT booking_id, COUNT(*) AS rooms_booked, COUNT(*) FILTER (WHERE bookvalid_flag = 1) AS valid_rooms,
         CAST(SUM(CASE WHEN bookvalid_flag = 1 THEN room_money END) AS DECIMAL(22,2)) AS quoted
  FROM booked_room GROUP BY booking_id
)
SELECT b.booking_id, b.customer_id, b.booking_time, pb.rooms_booked, pb.valid_rooms, pb.quoted
FROM booking b JOIN pb ON b.booking_id = pb.booking_id
WHERE pb.valid_rooms >= 1
  AND NOT EXISTS (SELECT 1 FROM check_in c WHERE c.booking_id = b.booking_id)
"""

CANCELLATION_REPORT_SQL = """
WITH c AS (
  SELECT strftime(timezone('UTC', br.booktime), '%Y%m') AS month, ri.hotel_id,
         NULLIF(lower(regexp_replace(br.disable_reason, '^\\s+|\\s+$', '', 'g')), '') AS reason,
         br.room_money, (epoch_us(br.disable_time) - epoch_us(br.booktime)) / 3600000000.0 AS hours
  FROM booked_room br LEFT JOIN room_info ri ON br.roominfo_id = ri.roominfo_id
  WHERE br.bookvalid_flag = 0
)
SELECT month, hotel_id, reason, COUNT(*) AS cancelled_rooms, CAST(SUM(room_money) AS DECIMAL(22,2)) AS quoted,
       AVG(hours) AS hours_to_cancel
FROM c GROUP BY month, hotel_id, reason
"""

BOOKING_CONVERSION_SQL = """
WITH u AS (SELECT DISTINCT checkin_room_id FROM stay),
c AS (
  SELECT ri.hotel_id, strftime(timezone('UTC', br.booktime), '%Y%m') AS month, br.bookvalid_flag,
         u.checkin_room_id AS used
  FROM booked_room br LEFT JOIN room_info ri ON br.roominfo_id = ri.roominfo_id
  LEFT JOIN u ON br.checkin_room_id = u.checkin_room_id
)
SELECT hotel_id, month, COUNT(*) AS booked_rooms, COUNT(*) FILTER (WHERE bookvalid_flag = 0) AS cancelled,
       COUNT(used) AS stayed, CAST(COUNT(used) AS DOUBLE) / COUNT(*) AS conversion
FROM c GROUP BY hotel_id, month
"""

BOOKING_LEAD_TIME_SQL = """
SELECT br.bookedroom_id, br.checkin_room_id, br.booktime, s.checking_time,
       CAST(trunc((epoch_us(s.checking_time) - epoch_us(br.booktime)) / 3600000000.0) AS BIGINT) AS lead_hours,
       CAST(trunc((epoch_us(s.checking_time) - epoch_us(br.booktime)) / 86400000000.0) AS BIGINT) AS lead_days
FROM booked_room br JOIN stay s ON br.checkin_room_id = s.checkin_room_id
WHERE br.booktime IS NOT NULL AND s.checking_time IS NOT NULL
"""

BOOKING_PACE_SQL = """
WITH n AS (
  SELECT b.*, ri.hotel_id,
         unnest(generate_series(p.planned_arrival, p.planned_arrival + p.planned_nights - 1, INTERVAL 1 DAY)) AS night
  FROM booked_room b JOIN room_plan p ON b.bookedroom_id = p.bookedroom_id
  LEFT JOIN room_info ri ON b.roominfo_id = ri.roominfo_id
), s AS (SELECT n.*, l.lead_days, timezone('UTC', night - to_days(l.lead_days)) AS seen_at
         FROM n, (VALUES (0), (7), (14), (28), (56)) l(lead_days)
         WHERE night BETWEEN TIMESTAMP '2016-01-01' AND TIMESTAMP '2018-12-31')
SELECT hotel_id, CAST(night AS DATE) AS night, CAST(lead_days AS INTEGER) AS lead_days, COUNT(*) AS rooms_on_books
FROM s WHERE booktime < seen_at AND (bookvalid_flag IS NULL OR bookvalid_flag <> 0 OR disable_time >= seen_at)
GROUP BY hotel_id, night, lead_days
"""
