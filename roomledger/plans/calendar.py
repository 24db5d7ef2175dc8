"""Calendar jobs applied to the operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomledger.operators import calendar_jobs as cj
from roomledger.session import use_utc
from roomledger.sources.operational import Sources


def _src(spark: SparkSession, data_dir: str) -> Sources:
    use_utc(spark)
    return Sources(spark, data_dir)


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking arrival dates typed as ``yyyyMMdd``, cleaned."""
    booking = _src(spark, data_dir).booking.select("booking_id", "arrive_date")
    return cj.normalize_dates(booking, "arrive_date", "yyyyMMdd", "yyyy-MM-dd", prefix="arrive")


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    stay = _src(spark, data_dir).stay.select("checkin_room_id", "checking_time")
    return cj.calendar_attributes(stay, "checking_time")


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    booked = _src(spark, data_dir).booked_room.select("bookedroom_id", "booktime")
    return cj.period_bounds(booked, "booktime")


def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return cj.week_calendar(_src(spark, data_dir).stay, "checking_time")


def shift_dates(spark: SparkSession, data_dir: str, unit: str = "MONTH", amount: int = 1) -> DataFrame:
    stay = _src(spark, data_dir).stay.select("checkin_room_id", "checking_time")
    return cj.shift_dates(stay, "checking_time", unit, amount)


def stay_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    stay = _src(spark, data_dir).stay.select("checkin_room_id", "checking_time", "true_chkout_time")
    return cj.stay_durations(stay, "checking_time", "true_chkout_time").drop("checking_time", "true_chkout_time")
