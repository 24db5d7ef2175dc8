"""Batch review jobs over the review feed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomledger.operators import reviews as rv
from roomledger.operators import stays as st
from roomledger.session import target_database, use_utc
from roomledger.sources.operational import Sources
from roomledger.sources.warehouse import materialize_report, qualified


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return Sources(spark, data_dir).review_feed


def _unique_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review once, without its text.

    Redeliveries are whole copies, so distinct parsed rows are distinct
    messages, and the raw lines never have to be shuffled.
    """
    reviews = rv.parse_reviews(_feed(spark, data_dir))
    return reviews.select(*[c for c in reviews.columns if c != "comment"]).distinct()


def parse_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.parse_reviews(_feed(spark, data_dir))


def review_rejects(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Quarantine the lines that do not parse in ``<database>.review_rejects``
    (a new database when none is named), replacing an earlier run's."""
    rejects = rv.review_rejects(_feed(spark, data_dir))
    table = qualified(target_database(spark, "reviews", database), "review_rejects")
    materialize_report(rejects, table, mode="overwrite")
    return spark.table(table)


def encode_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.encode_reviews(rv.parse_reviews(_feed(spark, data_dir)))


def stamp_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.stamp_reviews(rv.parse_reviews(_feed(spark, data_dir)))


def bad_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.bad_reviews(rv.parse_reviews(_feed(spark, data_dir)))


def review_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.review_risk(rv.parse_reviews(_feed(spark, data_dir)))


def review_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.review_dedup(_feed(spark, data_dir))


def daily_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.daily_review_stats(rv.parse_reviews(_feed(spark, data_dir)))


def review_alert_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.review_alert_daily_counts(rv.review_risk(rv.parse_reviews(_feed(spark, data_dir))))


def platform_monthly_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.platform_monthly_reviews(_unique_reviews(spark, data_dir))


def hotel_review_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.hotel_review_scorecard(_unique_reviews(spark, data_dir))


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.complaint_terms(rv.parse_reviews(_feed(spark, data_dir)))


def hourly_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.hourly_review_volume(_unique_reviews(spark, data_dir))


def review_vs_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)  # before any expression takes the session's time zone
    t = Sources(spark, data_dir)
    occupancy = st.hotel_monthly_occupancy(st.occupancy_series(t.check_in, t.stay), t.room_info)
    return rv.review_vs_occupancy(_unique_reviews(spark, data_dir), occupancy)
