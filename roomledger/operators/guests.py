"""Guests: linking guests to stays, spend summaries and identity clusters.

Scale notes: a few agency accounts carry a large share of all bookings, so
the guest-to-booking link is a left-semi join (the guest table is unique on
``customer_id`` and contributes no columns) whose heavy accounts are split
off and joined through a broadcast of just their keys.  Distinct guest counts are planned by Catalyst
as a two-level aggregation keyed by (group, customer), which spreads a hot
hotel across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions import calendar as cal
from roomledger.operators.dimensions import skew_split_join

GUEST_STAY_COLUMNS = (
    "customer_id",
    "booking_id",
    "check_in_id",
    "hotel_id",
    "sum_fee",
    "checkin_room_id",
    "roominfo_id",
    "checking_time",
    "true_chkout_time",
)


def guest_stays(guest: DataFrame, booking: DataFrame, check_in: DataFrame, stay: DataFrame) -> DataFrame:
    """Guests linked to their room stays: guest -> booking -> check-in -> stay.

    Inner equality joins; a NULL or unmatched key at any step drops the row
    (walk-ins, unknown guests, bookings never checked in).  ``guest`` is
    unique on ``customer_id``, so the first join is a semi join, split so
    that the bookings of heavy accounts (agencies) skip the shuffle.
    """
    known = skew_split_join(
        booking.select("booking_id", "customer_id"), guest.select("customer_id"), "customer_id", "left_semi"
    )
    with_checkin = known.join(check_in.select("check_in_id", "booking_id", "hotel_id", "sum_fee"), "booking_id")
    st = stay.select("check_in_id", "checkin_room_id", "roominfo_id", "checking_time", "true_chkout_time")
    return with_checkin.join(st, "check_in_id").select(*GUEST_STAY_COLUMNS)


def _nights() -> F.Column:
    return cal.days_between(F.col("checking_time"), F.col("true_chkout_time"))


def _summary_aggs() -> list[F.Column]:
    return [
        F.countDistinct("customer_id").alias("guests"),
        F.sum(_nights()).cast("long").alias("nights"),
        F.sum("sum_fee").cast("decimal(22,2)").alias("spend"),
    ]


def _summary_ratios(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys,
        "guests",
        "nights",
        F.try_divide(F.col("nights").cast("double"), F.col("guests")).alias("nights_per_guest"),
        "spend",
        F.try_divide(F.col("spend").cast("double"), F.col("guests")).alias("spend_per_guest"),
    )


def guest_summary(stays: DataFrame) -> DataFrame:
    """Chain-wide totals over guest stays (no date filter), one row.

    ``nights`` sums the calendar days of each stay (a stay with a NULL time
    adds nothing); ``spend`` sums the check-in bill once per room stay.
    With no rows: 0 guests and NULL for the rest.
    """
    return _summary_ratios(stays.agg(*_summary_aggs()), [])


def hotel_guest_summary(stays: DataFrame) -> DataFrame:
    """:func:`guest_summary` per check-in hotel; a guest counts in each hotel."""
    return _summary_ratios(stays.groupBy("hotel_id").agg(*_summary_aggs()), ["hotel_id"])


def guest_summary_by_month(stays: DataFrame) -> DataFrame:
    """:func:`guest_summary` per arrival month (UTC ``yyyyMM``) and hotel."""
    arrived = stays.where(F.col("checking_time").isNotNull()).withColumn(
        "month", cal.yyyymm(F.col("checking_time"))
    )
    return _summary_ratios(arrived.groupBy("month", "hotel_id").agg(*_summary_aggs()), ["month", "hotel_id"])


def guest_sketches(stays: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """A mergeable HyperLogLog sketch of the guests per arrival month and hotel.

    Sketches are built map-side and merged, with a fixed size per group,
    so the cost does not grow with the guests per group; they can be
    rolled up further (for example to quarters or to the chain) with
    ``hll_union_agg`` without rereading the stays.
    """
    arrived = stays.where(F.col("checking_time").isNotNull())
    return arrived.groupBy(cal.yyyymm(F.col("checking_time")).alias("month"), "hotel_id").agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("guest_sketch")
    )


def approx_guests_by_hotel_month(stays: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct guests per arrival month and hotel.

    Small groups are counted from the sketch's exact coupon list; large
    ones have a relative standard error of about 0.8% at ``lg_config_k`` 14.
    """
    return guest_sketches(stays, lg_config_k).select(
        "month", "hotel_id", F.hll_sketch_estimate("guest_sketch").cast("double").alias("approx_guests")
    )


def approx_guests_by_hotel_quarter(sketches: DataFrame) -> DataFrame:
    """Approximate distinct guests per arrival quarter and hotel, merged from
    the monthly sketches of :func:`guest_sketches` (no rereading of stays).
    A guest arriving in two months of a quarter counts once."""
    quarter = F.concat(F.substring("month", 1, 4), F.lit("Q"), F.ceil(F.substring("month", 5, 2).cast("int") / 3))
    merged = sketches.groupBy(quarter.alias("quarter"), "hotel_id").agg(
        F.hll_union_agg("guest_sketch").alias("guest_sketch")
    )
    return merged.select(
        "quarter", "hotel_id", F.hll_sketch_estimate("guest_sketch").cast("double").alias("approx_guests")
    )


def top_guests_by_spend(stays: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` guests by spend (ties broken by smaller ``customer_id``).

    Per-guest totals are one aggregation; the top-k is taken per partition
    and merged (``TakeOrderedAndProject``), so only ``top`` rows per task
    move; the final numbering runs over those ``top`` rows.
    """
    per_guest = stays.groupBy("customer_id").agg(
        F.sum("sum_fee").cast("decimal(22,2)").alias("spend"),
        F.count(F.lit(1)).alias("stays"),
        F.countDistinct("check_in_id").alias("check_ins"),
        F.sum(_nights()).cast("long").alias("nights"),
    )
    order = [F.col("spend").desc(), F.col("customer_id").asc()]
    best = per_guest.where(F.col("spend").isNotNull()).orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("spend_rank"),
        "customer_id",
        "spend",
        "stays",
        "check_ins",
        "nights",
    )


def repeat_guests(stays: DataFrame) -> DataFrame:
    """Share of each hotel's guests with two or more check-ins there."""
    per_guest = stays.groupBy("hotel_id", "customer_id").agg(F.countDistinct("check_in_id").alias("visits"))
    per_hotel = per_guest.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("guests"), F.count_if(F.col("visits") >= 2).alias("repeat_guests")
    )
    return per_hotel.withColumn("repeat_share", F.col("repeat_guests") / F.col("guests"))


def guest_retention(stays: DataFrame) -> DataFrame:
    """How many guests come back in the months after their first stay.

    A guest belongs to the month of their first arrival anywhere in the chain
    and is active in each month in which a stay of theirs begins.  A guest's
    months are collected as a set, which holds one number for each.
    """
    month = F.year("checking_time") * 12 + F.month("checking_time") - 1
    guests = stays.where(F.col("checking_time").isNotNull()).groupBy("customer_id").agg(F.min(month).alias("first"), F.collect_set(month).alias("months"))
    active = guests.select("first", F.explode("months").alias("month")).groupBy("first", "month").agg(F.count(F.lit(1)).alias("active_guests"))
    # every guest is active in the first month; this window runs over one row per pair of months
    size = F.max(F.when(F.col("month") == F.col("first"), F.col("active_guests"))).over(Window.partitionBy("first"))
    return active.withColumn("cohort_size", size).select(
        F.format_string("%04d%02d", (F.col("first") / 12).cast("int"), F.col("first") % 12 + 1).alias("cohort"),
        (F.col("month") - F.col("first")).cast("int").alias("months_after"),
        "active_guests",
        "cohort_size",
        (F.col("active_guests") / F.col("cohort_size")).alias("retention"),
    )


def guests_since(booking: DataFrame, stays: DataFrame, day: str) -> DataFrame:
    """``customer_id`` of the guests who booked, arrived or left on ``day`` or later, or are still in house."""
    since = F.lit(day).cast("timestamp")
    recent = (F.col("checking_time") >= since) | (F.col("true_chkout_time") >= since) | F.col("true_chkout_time").isNull()
    ids = booking.where(F.col("booking_time") >= since).select("customer_id").unionByName(stays.where(recent).select("customer_id"))
    return ids.where(F.col("customer_id").isNotNull()).distinct()


def without_personal_data(guests: DataFrame, kept: DataFrame) -> DataFrame:
    """Guest rows in which only those of ``kept`` have more than their ``customer_id`` and ``month``."""
    marked = guests.join(kept.select("customer_id", F.lit(True).alias("_kept")), "customer_id", "left")
    values = [c if c in ("customer_id", "month") else F.when(F.col("_kept"), F.col(c)).alias(c) for c in guests.columns]
    return marked.select(*values)


def normalized_certificate(c: F.Column) -> F.Column:
    return F.upper(F.regexp_replace(c, r"\s", ""))


def normalized_phone(c: F.Column) -> F.Column:
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.when((F.length(digits) == 13) & digits.startswith("86"), F.substring(digits, 3, 11)).otherwise(digits)


def guest_clusters(guest: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Group guest records of one person, linked by certificate or phone.

    Connected components over the bipartite graph guest <-> identifier.
    Only identifiers held by two or more guests can link anyone, so the
    rounds run over the guests holding such a shared identifier; everyone
    else is a cluster of one.  Each round is minimum-label propagation with
    pointer jumping: every identifier takes the smallest label of its
    guests, every guest the smallest label of its identifiers, then each
    label is replaced by its label's label.  Rounds repeat until no label
    changes (no cap), so the result is exact.  A round is a few shuffles
    over the shared edges; its result is reliably checkpointed, which cuts
    the lineage, and the change flag is counted from it.

    ``cluster_id`` is the smallest ``customer_id`` of the group and
    ``cluster_size`` its number of customers.
    """
    ident = F.array(
        F.concat(F.lit("C:"), normalized_certificate(F.col("certificate_no"))),
        F.concat(F.lit("P:"), normalized_phone(F.col("phoneno"))),
    )
    edges = (
        guest.select("customer_id", F.explode(ident).alias("key"))
        .where(F.col("key").isNotNull() & (F.length("key") > 2))
        .distinct()
    )
    shared_keys = edges.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") >= 2)
    # Short lineage (scan, explode, distinct, semi join): caching is enough here;
    # the per-round labels, whose lineage grows, are checkpointed below.
    edges = edges.join(shared_keys.select("key"), "key", "left_semi").cache()
    labels = edges.select("customer_id").distinct().withColumn("label", F.col("customer_id"))
    while True:
        key_label = edges.join(labels, "customer_id").groupBy("key").agg(F.min("label").alias("key_label"))
        offered = edges.join(key_label, "key").groupBy("customer_id").agg(F.min("key_label").alias("offered"))
        stepped = labels.join(offered, "customer_id", "left").select(
            "customer_id", F.col("label").alias("before"), F.least("label", F.coalesce("offered", "label")).alias("label")
        )
        jump = stepped.select(F.col("customer_id").alias("label"), F.col("label").alias("label_of_label"))
        jumped = stepped.join(jump, "label", "left").select(
            "customer_id", "before", F.least("label", F.coalesce("label_of_label", "label")).alias("label")
        )
        jumped = jumped.checkpoint() if checkpoint else jumped.cache()
        changed = jumped.where(F.col("label") != F.col("before")).limit(1).count()
        labels = jumped.select("customer_id", "label")
        if changed == 0:
            break
    if checkpoint:  # nothing reads the edges any more
        edges.unpersist()
    # Guests holding a shared identifier form every cluster of two or more;
    # sizes are counted over them, and everyone else is a cluster of one.
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    clustered = labels.join(sizes, "label")
    return (
        guest.select("customer_id")
        .distinct()
        .join(clustered, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("label", "customer_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).cast("long").alias("cluster_size"),
        )
    )


# DuckDB reference SQL.

_GUEST_STAYS_CTE = """
WITH gs AS (
  SELECT b.customer_id, b.booking_id, c.check_in_id, c.hotel_id, c.sum_fee,
         s.checkin_room_id, s.roominfo_id, s.checking_time, s.true_chkout_time,
         date_diff('day', CAST(timezone('UTC', s.checking_time) AS DATE),
                   CAST(timezone('UTC', s.true_chkout_time) AS DATE)) AS nights
  FROM guest g JOIN booking b ON g.customer_id = b.customer_id
  JOIN check_in c ON b.booking_id = c.booking_id
  JOIN stay s ON c.check_in_id = s.check_in_id
)
"""

GUEST_STAYS_SQL = (
    _GUEST_STAYS_CTE
    + """
SELECT customer_id, booking_id, check_in_id, hotel_id, sum_fee, checkin_room_id, roominfo_id,
       checking_time, true_chkout_time FROM gs
"""
)

_SUMMARY_COLUMNS = """
  COUNT(DISTINCT customer_id) AS guests,
  CAST(SUM(nights) AS BIGINT) AS nights,
  CAST(SUM(nights) AS DOUBLE) / NULLIF(COUNT(DISTINCT customer_id), 0) AS nights_per_guest,
  CAST(SUM(sum_fee) AS DECIMAL(22,2)) AS spend,
  CAST(SUM(sum_fee) AS DOUBLE) / NULLIF(COUNT(DISTINCT customer_id), 0) AS spend_per_guest
"""

GUEST_SUMMARY_SQL = _GUEST_STAYS_CTE + f"SELECT {_SUMMARY_COLUMNS} FROM gs"

HOTEL_GUEST_SUMMARY_SQL = _GUEST_STAYS_CTE + f"SELECT hotel_id, {_SUMMARY_COLUMNS} FROM gs GROUP BY hotel_id"

GUEST_SUMMARY_BY_MONTH_SQL = (
    _GUEST_STAYS_CTE
    + f"""
SELECT strftime(timezone('UTC', checking_time), '%Y%m') AS month, hotel_id, {_SUMMARY_COLUMNS}
FROM gs WHERE checking_time IS NOT NULL GROUP BY 1, 2
"""
)

TOP_GUESTS_BY_SPEND_SQL = (
    _GUEST_STAYS_CTE
    + """
, pg AS (
  SELECT customer_id, CAST(SUM(sum_fee) AS DECIMAL(22,2)) AS spend, COUNT(*) AS stays,
         COUNT(DISTINCT check_in_id) AS check_ins, CAST(SUM(nights) AS BIGINT) AS nights
  FROM gs GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS spend_rank,
       customer_id, spend, stays, check_ins, nights
FROM pg WHERE spend IS NOT NULL
ORDER BY spend DESC, customer_id LIMIT 100
"""
)

REPEAT_GUESTS_SQL = (
    _GUEST_STAYS_CTE
    + """
, v AS (SELECT hotel_id, customer_id, COUNT(DISTINCT check_in_id) AS visits FROM gs GROUP BY 1, 2)
SELECT hotel_id, COUNT(*) AS guests, COUNT(*) FILTER (WHERE visits >= 2) AS repeat_guests,
       CAST(COUNT(*) FILTER (WHERE visits >= 2) AS DOUBLE) / COUNT(*) AS repeat_share
FROM v GROUP BY hotel_id
"""
)

GUEST_RETENTION_SQL = """
WITH s AS (
  SELECT DISTINCT g.customer_id, date_trunc('month', timezone('UTC', s.checking_time)) AS month
  FROM guest g JOIN booking b ON g.customer_id = b.customer_id JOIN check_in c ON b.booking_id = c.booking_id
  JOIN stay s ON c.check_in_id = s.check_in_id WHERE s.checking_time IS NOT NULL
), f AS (SELECT *, MIN(month) OVER (PARTITION BY customer_id) AS first FROM s),
n AS (SELECT first, COUNT(DISTINCT customer_id) AS cohort_size FROM f GROUP BY first)
SELECT strftime(f.first, '%Y%m') AS cohort, CAST(date_diff('month', f.first, f.month) AS INTEGER) AS months_after,
       COUNT(*) AS active_guests, n.cohort_size, COUNT(*) / n.cohort_size AS retention
FROM f JOIN n USING (first) GROUP BY f.first, f.month, n.cohort_size
"""

GUEST_ERASURE_SQL = _GUEST_STAYS_CTE + """
, kept AS (
  SELECT customer_id FROM booking WHERE booking_time >= TIMESTAMPTZ '2018-01-01 00:00:00+00'
  UNION SELECT customer_id FROM gs WHERE checking_time >= TIMESTAMPTZ '2018-01-01 00:00:00+00'
    OR true_chkout_time >= TIMESTAMPTZ '2018-01-01 00:00:00+00' OR true_chkout_time IS NULL
)
SELECT g.* FROM guest g WHERE customer_id IN (SELECT customer_id FROM kept WHERE customer_id IS NOT NULL)
UNION ALL
SELECT customer_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM guest
WHERE customer_id NOT IN (SELECT customer_id FROM kept WHERE customer_id IS NOT NULL)
"""
