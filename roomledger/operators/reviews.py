"""Guest reviews from the message feed: parsing, rejects, risk labels and
review statistics.  Every transform here works on a batch DataFrame and,
unchanged, on a streaming one (see :mod:`roomledger.streaming`).

A feed row is ``(feed_partition, feed_offset, ingest_ts, line)``; a message
may be delivered twice, as a whole copy with the same identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions import calendar as cal
from roomledger.functions import reviews as wire

FEED_IDENTITY = ("feed_partition", "feed_offset", "ingest_ts")
REVIEW_FIELDS = ("platform", "hotel_id", "comment", *wire.SCORE_COLUMNS)
ALERT_COLUMNS = ("day", "platform", "hotel_id", "comment", *wire.SCORE_COLUMNS, "risk_level")


def with_parse(feed: DataFrame) -> DataFrame:
    """Feed rows with the eight typed fields and a ``reason`` (NULL when the
    line parses).

    The line is split once in its own projection; the fields are then
    evaluated inside a one-row generator, which keeps Catalyst from copying
    the field expressions into both the filter and the projection that
    follow, so each line is parsed exactly once.
    """
    staged = feed.withColumn("_fields", wire.split_fields(F.col("line"))).withColumn(
        "_laid_out", wire.layout_ok(F.col("line"))
    )
    parsed = F.array(wire.parsed_struct(F.col("_fields"), F.col("_laid_out")))
    return staged.select(*feed.columns, F.inline(parsed))


def parse_reviews(feed: DataFrame) -> DataFrame:
    """Lines that parse, as eight typed fields beside the message identity."""
    return with_parse(feed).where(F.col("reason").isNull()).select(*FEED_IDENTITY, *REVIEW_FIELDS)


def review_rejects(feed: DataFrame) -> DataFrame:
    """Lines that do not parse, unchanged, with ``too_few_fields`` or ``bad_number``."""
    return with_parse(feed).where(F.col("reason").isNotNull()).select(*FEED_IDENTITY, "line", "reason")


def encode_reviews(reviews: DataFrame) -> DataFrame:
    """Parsed reviews back to wire lines (see :func:`wire.encode_line`)."""
    line = wire.encode_line(
        F.col("platform"), F.col("hotel_id"), F.col("comment"), [F.col(c) for c in wire.SCORE_COLUMNS]
    )
    return reviews.select("feed_partition", "feed_offset", line.alias("line"))


def stamp_reviews(reviews: DataFrame) -> DataFrame:
    """Event time from the feed stamp; the processing clock only when it is
    missing, so replaying a feed keeps every stamped review's day."""
    event_ts = F.coalesce(F.col("ingest_ts"), F.current_timestamp())
    return reviews.withColumn("event_ts", event_ts).withColumn("day", cal.utc_date(F.col("event_ts")))


def bad_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with an overall score of three or lower (below 1 included)."""
    return reviews.where(F.col("sum_score") <= 3)


def review_risk(reviews: DataFrame) -> DataFrame:
    """Alert rows: the review's day, its fields and a risk label
    (medium at overall score 3, high below)."""
    return stamp_reviews(bad_reviews(reviews)).select(
        "day",
        "platform",
        "hotel_id",
        "comment",
        *wire.SCORE_COLUMNS,
        wire.risk_level(F.col("sum_score")).alias("risk_level"),
    )


def review_dedup(feed: DataFrame) -> DataFrame:
    """One row per message ``(feed_partition, feed_offset)``.

    Redeliveries are whole copies, so keeping any copy is exact.  The
    aggregation is partial per task first, so repeated messages collapse
    before the shuffle.
    """
    return feed.dropDuplicates(["feed_partition", "feed_offset"])


def daily_stats_aggs() -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("review_count"),
        F.max("sum_score").alias("max_score"),
        F.min("sum_score").alias("min_score"),
        F.avg("clean_score").alias("clean_avg"),
        F.avg("service_score").alias("service_avg"),
        F.avg("security_score").alias("security_avg"),
        F.avg("style_score").alias("style_avg"),
    ]


DAILY_STATS_COLUMNS = (
    "day",
    "hotel_id",
    "review_count",
    "max_score",
    "min_score",
    "clean_avg",
    "service_avg",
    "security_avg",
    "style_avg",
)


def daily_review_stats(reviews: DataFrame) -> DataFrame:
    """Per (day, hotel): review count, highest and lowest overall score and
    the average of each sub-score from its own column."""
    return stamp_reviews(reviews).groupBy("day", "hotel_id").agg(*daily_stats_aggs()).select(*DAILY_STATS_COLUMNS)


def platform_key(c: F.Column) -> F.Column:
    return wire.ascii_lower(wire.strip_ascii_space(c))


def platform_monthly_reviews(unique_reviews: DataFrame) -> DataFrame:
    """Review volume, rating and bad share per month and normalised platform."""
    stamped = unique_reviews.where(F.col("ingest_ts").isNotNull())
    out = stamped.groupBy(
        cal.yyyymm(F.col("ingest_ts")).alias("month"), platform_key(F.col("platform")).alias("platform_key")
    ).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("sum_score") <= 3).alias("bad"),
        F.avg("sum_score").alias("avg_score"),
    )
    return out.select("month", "platform_key", "reviews", "bad", (F.col("bad") / F.col("reviews")).alias("bad_share"), "avg_score")


def hotel_review_scorecard(unique_reviews: DataFrame) -> DataFrame:
    """All-time volume, averages and risk counts per hotel id."""
    return unique_reviews.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("sum_score").alias("avg_score"),
        F.avg("clean_score").alias("clean_avg"),
        F.avg("service_score").alias("service_avg"),
        F.avg("security_score").alias("security_avg"),
        F.avg("style_score").alias("style_avg"),
        F.count_if(F.col("sum_score") == 3).alias("medium_risk"),
        F.count_if(F.col("sum_score") < 3).alias("high_risk"),
        F.min("ingest_ts").alias("first_seen"),
        F.max("ingest_ts").alias("last_seen"),
    )


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """Terms that a hotel's bad reviews use more often than its good ones.

    ``reviews`` are parsed reviews, redeliveries included.  A term is a run of
    letters and digits, in lower case and with full-width characters as ASCII,
    and counts once per review.
    """
    wide, narrow = ("".join(chr(first + i) for i in range(94)) for first in (0xFF01, 0x21))
    text = F.lower(F.translate("comment", wide, narrow))
    once = reviews.select("feed_partition", "feed_offset", "hotel_id", (F.col("sum_score") <= 3).alias("bad"), text.alias("text")).distinct()
    hotels = once.groupBy("hotel_id").agg(F.count_if("bad").alias("all_bad"), F.count_if(~F.col("bad")).alias("all_good"))
    terms = F.array_distinct(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    used = once.select("hotel_id", "bad", F.explode(terms).alias("term"))
    counts = used.groupBy("hotel_id", "term").agg(F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("good_reviews"))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return (
        counts.join(hotels, "hotel_id")
        .withColumn("bad_share", share(F.col("bad_reviews"), F.col("all_bad")))
        .withColumn("good_share", share(F.col("good_reviews"), F.col("all_good")))
        .where("bad_share > good_share")
        .select("hotel_id", "term", "bad_reviews", "good_reviews", "bad_share", "good_share")
    )


def hourly_review_volume(unique_reviews: DataFrame) -> DataFrame:
    """Reviews, bad reviews and average rating per hotel and UTC hour."""
    stamped = unique_reviews.where(F.col("ingest_ts").isNotNull())
    return stamped.groupBy("hotel_id", F.date_trunc("HOUR", F.col("ingest_ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("sum_score") <= 3).alias("bad"),
        F.avg("sum_score").alias("avg_score"),
    )


def review_alert_daily_counts(alerts: DataFrame) -> DataFrame:
    """Medium and high alerts per day, hotel and platform as parsed."""
    out = alerts.groupBy("day", "hotel_id", "platform").agg(
        F.count_if(F.col("risk_level") == wire.MEDIUM_RISK).alias("medium"),
        F.count_if(F.col("risk_level") == wire.HIGH_RISK).alias("high"),
    )
    return out.select("day", "hotel_id", "platform", (F.col("medium") + F.col("high")).alias("alerts"), "medium", "high")


def monthly_review_figures(unique_reviews: DataFrame) -> DataFrame:
    stamped = unique_reviews.where(F.col("ingest_ts").isNotNull())
    return stamped.groupBy(cal.yyyymm(F.col("ingest_ts")).alias("month"), "hotel_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("sum_score").alias("avg_score"),
        (F.count_if(F.col("sum_score") <= 3) / F.count(F.lit(1))).alias("bad_share"),
    )


def review_vs_occupancy(unique_reviews: DataFrame, hotel_occupancy: DataFrame) -> DataFrame:
    """Monthly review rating beside monthly hotel occupancy (both aggregated
    per (month, hotel) before the join, so the join is small)."""
    occ = hotel_occupancy.select("month", "hotel_id", "live_rate", "sum_live_days")
    return occ.join(monthly_review_figures(unique_reviews), ["month", "hotel_id"]).select(
        "month", "hotel_id", "live_rate", "sum_live_days", "reviews", "avg_score", "bad_share"
    )


# DuckDB reference SQL.  ``_PARSED`` states the parse rule with regular
# expressions: field 2 and fields 4-8 must be integers.

_PARSED = r"""
WITH f AS (
  SELECT feed_partition, feed_offset, ingest_ts, line, string_split(line, '|') AS parts FROM review_feed
), n AS (
  SELECT *, len(parts) AS nf,
         list_transform(parts, lambda x: CASE WHEN regexp_full_match(x, '[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*')
                                         THEN TRY_CAST(trim(x, ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) END) AS ints
  FROM f
), p AS (
  SELECT *,
         CASE WHEN nf < 8 THEN 'too_few_fields'
              WHEN ints[2] IS NULL OR ints[4] IS NULL OR ints[5] IS NULL OR ints[6] IS NULL
                   OR ints[7] IS NULL OR ints[8] IS NULL THEN 'bad_number' END AS reason
  FROM n
), ok AS (
  SELECT feed_partition, feed_offset, ingest_ts, parts[1] AS platform, ints[2] AS hotel_id, parts[3] AS comment,
         ints[4] AS sum_score, ints[5] AS clean_score, ints[6] AS service_score, ints[7] AS security_score,
         ints[8] AS style_score
  FROM p WHERE reason IS NULL
)
"""

PARSE_REVIEWS_SQL = _PARSED + "SELECT * FROM ok"
REVIEW_REJECTS_SQL = _PARSED + "SELECT feed_partition, feed_offset, ingest_ts, line, reason FROM p WHERE reason IS NOT NULL"
BAD_REVIEWS_SQL = _PARSED + "SELECT * FROM ok WHERE sum_score <= 3"
REVIEW_DEDUP_SQL = "SELECT DISTINCT * FROM review_feed"

_DEDUPED = _PARSED.replace("FROM review_feed", "FROM (SELECT DISTINCT * FROM review_feed)")

REVIEW_RISK_SQL = (
    _PARSED
    + """
SELECT CAST(coalesce(timezone('UTC', ingest_ts), timezone('UTC', now())) AS DATE) AS day, platform, hotel_id, comment,
       sum_score, clean_score, service_score, security_score, style_score,
       CASE WHEN sum_score = 3 THEN '中等风险' ELSE '高风险' END AS risk_level
FROM ok WHERE sum_score <= 3
"""
)

DAILY_REVIEW_STATS_SQL = (
    _PARSED
    + """
SELECT CAST(coalesce(timezone('UTC', ingest_ts), timezone('UTC', now())) AS DATE) AS day, hotel_id,
       COUNT(*) AS review_count, MAX(sum_score) AS max_score, MIN(sum_score) AS min_score,
       AVG(clean_score) AS clean_avg, AVG(service_score) AS service_avg, AVG(security_score) AS security_avg,
       AVG(style_score) AS style_avg
FROM ok GROUP BY 1, 2
"""
)

PLATFORM_MONTHLY_REVIEWS_SQL = (
    _DEDUPED
    + r"""
, k AS (
  SELECT strftime(timezone('UTC', ingest_ts), '%Y%m') AS month,
         translate(regexp_replace(platform, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS platform_key, sum_score
  FROM ok WHERE ingest_ts IS NOT NULL
)
SELECT month, platform_key, COUNT(*) AS reviews, COUNT(*) FILTER (WHERE sum_score <= 3) AS bad,
       CAST(COUNT(*) FILTER (WHERE sum_score <= 3) AS DOUBLE) / COUNT(*) AS bad_share, AVG(sum_score) AS avg_score
FROM k GROUP BY 1, 2
"""
)

HOTEL_REVIEW_SCORECARD_SQL = (
    _DEDUPED
    + """
SELECT hotel_id, COUNT(*) AS reviews, AVG(sum_score) AS avg_score, AVG(clean_score) AS clean_avg,
       AVG(service_score) AS service_avg, AVG(security_score) AS security_avg, AVG(style_score) AS style_avg,
       COUNT(*) FILTER (WHERE sum_score = 3) AS medium_risk, COUNT(*) FILTER (WHERE sum_score < 3) AS high_risk,
       MIN(ingest_ts) AS first_seen, MAX(ingest_ts) AS last_seen
FROM ok GROUP BY hotel_id
"""
)

HOURLY_REVIEW_VOLUME_SQL = (
    _DEDUPED
    + """
SELECT hotel_id, timezone('UTC', date_trunc('hour', timezone('UTC', ingest_ts))) AS hour_start, COUNT(*) AS reviews,
       COUNT(*) FILTER (WHERE sum_score <= 3) AS bad, AVG(sum_score) AS avg_score
FROM ok WHERE ingest_ts IS NOT NULL GROUP BY 1, 2
"""
)

REVIEW_ALERT_DAILY_COUNTS_SQL = (
    _PARSED
    + """
SELECT CAST(coalesce(timezone('UTC', ingest_ts), timezone('UTC', now())) AS DATE) AS day, hotel_id, platform,
       COUNT(*) AS alerts, COUNT(*) FILTER (WHERE sum_score = 3) AS medium, COUNT(*) FILTER (WHERE sum_score < 3) AS high
FROM ok WHERE sum_score <= 3 GROUP BY 1, 2, 3
"""
)

ENCODE_REVIEWS_SQL = (
    _PARSED
    + r"""
SELECT feed_partition, feed_offset,
       concat_ws('|', regexp_replace(coalesce(platform, ''), '[|\r\n]', ' ', 'g'), coalesce(CAST(hotel_id AS VARCHAR), ''),
                 regexp_replace(coalesce(comment, ''), '[|\r\n]', ' ', 'g'), CAST(sum_score AS VARCHAR),
                 CAST(clean_score AS VARCHAR), CAST(service_score AS VARCHAR), CAST(security_score AS VARCHAR),
                 CAST(style_score AS VARCHAR)) AS line
FROM ok
"""
)

DEDUPLICATED_ALERTS_SQL = (
    _DEDUPED
    + """
SELECT feed_partition, feed_offset,
       CAST(coalesce(timezone('UTC', ingest_ts), timezone('UTC', now())) AS DATE) AS day, platform, hotel_id, comment,
       sum_score, clean_score, service_score, security_score, style_score,
       CASE WHEN sum_score = 3 THEN '中等风险' ELSE '高风险' END AS risk_level
FROM ok WHERE sum_score <= 3
"""
)


def _review_vs_occupancy_sql() -> str:
    from roomledger.operators.stays import HOTEL_MONTHLY_OCCUPANCY_SQL

    figures = (
        _DEDUPED
        + """
SELECT strftime(timezone('UTC', ingest_ts), '%Y%m') AS month, hotel_id, COUNT(*) AS reviews,
       AVG(sum_score) AS avg_score, CAST(COUNT(*) FILTER (WHERE sum_score <= 3) AS DOUBLE) / COUNT(*) AS bad_share
FROM ok WHERE ingest_ts IS NOT NULL GROUP BY 1, 2
"""
    )
    return f"""
SELECT o.month, o.hotel_id, o.live_rate, o.sum_live_days, r.reviews, r.avg_score, r.bad_share
FROM ({HOTEL_MONTHLY_OCCUPANCY_SQL}) o JOIN ({figures}) r ON o.month = r.month AND o.hotel_id = r.hotel_id
"""


REVIEW_VS_OCCUPANCY_SQL = _review_vs_occupancy_sql()
