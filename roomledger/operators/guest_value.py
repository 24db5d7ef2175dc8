"""Scores of guests by how lately, how often and for how much they stayed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORES = 5


def score_bounds(rows: DataFrame, column: str, bucket: Column) -> list:
    """The values from which on the scores 2 to :data:`SCORES` begin; null for one that no row gets.

    A row's score is 1 plus the whole part of SCORES times the share of rows with a smaller
    value.  Equal values are counted first, then summed up within each ``bucket``, which
    must rise with the value, and over the buckets, so no task sorts all rows.
    """
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = rows.groupBy(F.col(column).alias("value"), bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    buckets = values.groupBy("bucket").agg(F.sum("n").alias("n"))
    buckets = buckets.select("bucket", before(Window.orderBy("bucket")).alias("below"), total.alias("total"))
    lower = F.col("below") + before(Window.partitionBy("bucket").orderBy("value"))
    shares = values.join(buckets, "bucket").select("value", (lower * SCORES).alias("share"), "total")
    return list(shares.agg(*(F.min(F.when(F.col("share") >= k * F.col("total"), F.col("value"))).alias(f"from_{k}") for k in range(1, SCORES))).first())


def guest_value(clusters: DataFrame, stays: DataFrame) -> DataFrame:
    """One row per person with a check-in, with scores from 1 (lowest) to :data:`SCORES`.

    ``clusters`` are those of ``guest_clusters`` and ``stays`` the rows of
    ``guest_stays``; only stays with an arrival count.  A check-in counts once however
    many rooms it has, with its whole bill (none: 0).  Agency accounts with very many
    check-ins are summed up before they meet their cluster.  Equal values score alike.
    """
    arrived = stays.where(F.col("checking_time").isNotNull())
    visits = arrived.groupBy("customer_id", "check_in_id").agg(F.max("checking_time").alias("arrival"), F.max("sum_fee").alias("fee"))
    guests = visits.groupBy("customer_id").agg(F.max("arrival").alias("arrival"), F.count(F.lit(1)).alias("visits"), F.sum("fee").alias("fees"))
    persons = (
        guests.join(clusters, "customer_id")
        .groupBy("cluster_id")
        .agg(
            F.max("cluster_size").alias("customer_ids"),
            F.max("arrival").alias("last_arrival"),
            F.sum("visits").alias("check_ins"),
            F.coalesce(F.sum("fees"), F.lit(0)).cast("decimal(22,2)").alias("spend"),
        )
        .checkpoint()
    )
    measures = {
        "recency": ("last_arrival", F.to_date("last_arrival")),
        "frequency": ("check_ins", F.col("check_ins")),
        "value": ("spend", F.floor(F.col("spend") / 100)),
    }
    scores = {}
    for name, (column, bucket) in measures.items():
        bounds = [b for b in score_bounds(persons, column, bucket) if b is not None]
        kind = persons.schema[column].dataType
        scores[name] = sum((F.when(F.col(column) >= F.lit(b).cast(kind), 1).otherwise(0) for b in bounds), F.lit(1))
    return persons.withColumns(scores)
