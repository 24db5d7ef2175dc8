"""Histories kept as periods of validity instead of a copy for each month.

A row of the history is a source row with the months in which the snapshots held it
unchanged: from ``valid_from`` until before ``valid_to``, which is null while it still
holds.  The table has a partition for each month with what changed then: the rows that
began, and those that ended once more, still with the month in which they began.  So
taking in a snapshot compares it with the table once and writes the changes alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.session import shared_dir
from roomledger.sources import warehouse as wh

LAST_MONTH = "roomledger.last_month"


def last_month(spark: SparkSession, table: str) -> str | None:
    """The month whose snapshot was taken in last."""
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return found.get(LAST_MONTH)


def take_snapshot(snapshot: DataFrame, table: str, month: str) -> None:
    """Bring a history up to date with the whole source table as it is in ``month``.

    Rows are compared by all their columns, null being equal to null; a row that the
    snapshot repeats is kept once.  Those missing from it, or different, end with
    ``month``.  The table is created if absent.  The last month can be taken in again,
    corrected or not, and replaces what it did the first time; earlier ones can't.

    Only the partition of ``month`` is written, so a run that failed loses nothing of
    earlier months and is made good by repeating it.
    """
    spark, month = snapshot.sparkSession, wh.check_month(month)
    shared_dir(spark)
    columns = snapshot.columns
    if not spark.catalog.tableExists(table):
        empty = snapshot.limit(0).select("*", F.lit(month).alias("valid_from"), F.lit(month).alias("month"))
        empty.write.format("parquet").partitionBy("month").saveAsTable(table)
    last = last_month(spark, table)
    if last and last > month:
        raise ValueError(f"{table} already has {last}, so {month} can't be taken in any more")

    before = spark.table(table).where(F.col("month") < month)
    began = F.col("month") == F.col("valid_from")
    # months are compared as numbers, so that rows are grouped by hash and needn't be sorted
    both = before.select(*columns, F.col("valid_from").cast("int").alias("since"), F.when(began, 1).otherwise(-1).alias("held"), F.lit(0).alias("here")).unionByName(
        snapshot.select("*", F.lit(None).cast("int").alias("since"), F.lit(0).alias("held"), F.lit(1).alias("here"))
    )
    rows = both.groupBy(*columns).agg(F.max("since").alias("since"), F.sum("held").alias("held"), F.max("here").alias("here"))
    since = F.when(F.col("here") == 1, month).otherwise(_month("since"))
    changes = rows.where("held != here").select(*columns, since.alias("valid_from"), F.lit(month).alias("month"))
    if {"month": month} in wh.partitions(spark, table):
        wh.replace_partitions(changes, table, "month", [month])
    else:
        wh.overwrite_partitions(changes, table)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{LAST_MONTH}' = '{month}')")


def _month(number: str) -> Column:
    return F.lpad(F.col(number).cast("string"), 6, "0")


def periods(spark: SparkSession, table: str) -> DataFrame:
    """The whole history: the source's columns, ``valid_from`` and ``valid_to``."""
    changes = spark.table(table)
    rows = changes.groupBy(*[c for c in changes.columns if c != "month"]).agg(F.max(F.col("month").cast("int")).alias("ended"))
    return rows.withColumn("valid_to", F.nullif(_month("ended"), F.col("valid_from"))).drop("ended")


def valid_in(spark: SparkSession, table: str, month: str) -> DataFrame:
    """The source table as its snapshot of ``month`` was."""
    held = periods(spark, table).where((F.col("valid_from") <= month) & F.coalesce(F.col("valid_to") > month, F.lit(True)))
    return held.drop("valid_from", "valid_to")
