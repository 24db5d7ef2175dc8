"""Ingest and export jobs: scans, snapshots, monthly loads, materialized
reports, the wide-column export and source validation.

Jobs that write catalog tables take the name of their ``database``, which is
created if needed and kept.  Without one they use a new database under the
session's shared folder, which no other run meets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators import guests as gu
from roomledger.operators import rooms as rm
from roomledger.operators import stays as st
from roomledger.operators import validation
from roomledger.session import run_database, run_dir, target_database, use_utc
from roomledger.sources import warehouse as wh
from roomledger.sources.operational import Sources, partitioned_scan, read_table


def ops_table_scan(spark: SparkSession, data_dir: str, table: str = "stay") -> DataFrame:
    """One operational table, whole, with its declared schema."""
    use_utc(spark)
    return read_table(spark, data_dir, table)


def ops_partitioned_scan(
    spark: SparkSession,
    data_dir: str,
    table: str = "booked_room",
    column: str = "bookedroom_id",
    lower: int = 0,
    upper: int = 10_000_000,
    num_slices: int = 4,
) -> DataFrame:
    """A table read in slices on a numeric column; bounds set only the stride."""
    use_utc(spark)
    return partitioned_scan(spark, data_dir, table, column, lower, upper, num_slices)


def snapshot_refresh(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Recopy the six operational tables into a warehouse database, replacing
    the copies that it has."""
    use_utc(spark)
    db = target_database(spark, "warehouse", database)
    return wh.snapshot_refresh(spark, lambda name: read_table(spark, data_dir, name), db)


def warehouse_scan(spark: SparkSession, data_dir: str, table: str = "check_in") -> DataFrame:
    """Snapshot one table into the warehouse, then read it by database and name."""
    use_utc(spark)
    db = run_database(spark, "warehouse")
    wh.snapshot_refresh(spark, lambda name: read_table(spark, data_dir, name), db, tables=(table,))
    return wh.warehouse_scan(spark, db, table)


def monthly_load(
    spark: SparkSession,
    data_dir: str,
    table: str,
    month: str,
    overwrite: bool = False,
    runs: int = 1,
    database: str | None = None,
) -> DataFrame:
    """Load the whole operational ``table`` (``booked_room`` or ``guest``) as
    partition ``month`` of its history table ``<table>_history``, creating
    the histories if absent; returns the partition as stored."""
    use_utc(spark)
    db = target_database(spark, "history", database)
    wh.create_history_tables(spark, db)
    stored = None
    for _ in range(runs):
        stored = wh.monthly_load(spark, read_table(spark, data_dir, table), db, f"{table}_history", month, overwrite)
    return stored


def monthly_booked_room_load(
    spark: SparkSession, data_dir: str, month: str = "201703", database: str | None = None
) -> DataFrame:
    """Append all booked rooms as partition ``month`` of the booked-room history."""
    return monthly_load(spark, data_dir, "booked_room", month, database=database)


def monthly_guest_load(
    spark: SparkSession, data_dir: str, month: str = "201703", database: str | None = None
) -> DataFrame:
    """Append the guest register as partition ``month`` of the guest history."""
    return monthly_load(spark, data_dir, "guest", month, database=database)


def monthly_load_overwrite(
    spark: SparkSession, data_dir: str, month: str = "201703", database: str | None = None
) -> DataFrame:
    """Reload partition ``month`` twice with overwrite: one copy remains."""
    return monthly_load(spark, data_dir, "booked_room", month, overwrite=True, runs=2, database=database)


def materialize_report(
    spark: SparkSession,
    data_dir: str,
    months: tuple[str, ...] = ("201703", "201704"),
    mode: str = "ignore",
    database: str | None = None,
) -> DataFrame:
    """Save the monthly occupancy report of each month under one table name;
    in ``ignore`` mode the first month's rows stay."""
    use_utc(spark)
    t = Sources(spark, data_dir)
    table = wh.qualified(target_database(spark, "reports", database), "monthly_occupancy")
    for month in months:
        wh.materialize_report(st.monthly_occupancy(t.check_in, t.stay, month), table, mode)
    return spark.table(table)


def conform_booked_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return wh.conform_booked_rooms(read_table(spark, data_dir, "booked_room"))


def wide_column_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the booked-room cell table ordered by row key and read it back."""
    use_utc(spark)
    path = run_dir(spark, "wide_column_export")
    wh.write_cells(wh.wide_column_export(read_table(spark, data_dir, "booked_room")), path)
    return spark.read.parquet(path)


def ops_validation(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Count rule violations per table and quarantine the offending rows in
    ``<database>.quarantine_<table>`` (a new database when none is named)."""
    use_utc(spark)
    t = Sources(spark, data_dir)
    tables = {n: getattr(t, n) for n in ("guest", "booking", "booked_room", "check_in", "stay", "room_info")}
    _, counts = validation.validate(spark, tables, target_database(spark, "quarantine", database))
    return counts


MONTHLY_TABLES = ("booked_room_history", "guest_history", "monthly_occupancy", "room_report", "room_type_report", "hotel_report")
GUEST_REPORTS = ("guest_summary", "hotel_guest_summary")


def close_month(spark: SparkSession, data_dir: str, month: str, database: str) -> None:
    """Close one month in a lasting database.

    The snapshots are refreshed first, and everything else is made from them:
    the month's partition of both histories and of each monthly report, and the
    all-time guest reports.  All of it is replaced, so a rerun changes nothing,
    and other months stay.
    """
    snapshot_refresh(spark, data_dir, database)
    t = {name: wh.warehouse_scan(spark, database, name) for name in wh.SNAPSHOT_ORDER}
    wh.create_history_tables(spark, database)
    for name in ("booked_room", "guest"):
        wh.monthly_load(spark, t[name], database, f"{name}_history", month, overwrite=True)
    wh.replace_month(st.monthly_occupancy(t["check_in"], t["stay"], month), database, "monthly_occupancy", month)
    wh.replace_month(rm.room_report(t["stay"], t["booked_room"], t["check_in"], month), database, "room_report", month)
    saved = wh.warehouse_scan(spark, database, "room_report").where(F.col("month") == month).drop("month")
    typed = rm.room_type_lookup(saved, t["room_info"])
    wh.replace_month(rm.room_type_report(typed, month), database, "room_type_report", month)
    wh.replace_month(rm.hotel_report(typed, month), database, "hotel_report", month)
    stays = gu.guest_stays(t["guest"], t["booking"], t["check_in"], t["stay"])
    for name, report in zip(GUEST_REPORTS, (gu.guest_summary(stays), gu.hotel_guest_summary(stays))):
        wh.materialize_report(report, wh.qualified(database, name), mode="overwrite")


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    months: tuple[str, ...] = ("201703", "201704", "201704"),
    database: str | None = None,
) -> DataFrame:
    """Close months one after another in one database; returns the rows that
    each snapshot, guest report and month of a history or report then holds."""
    use_utc(spark)
    database = target_database(spark, "close", database)
    for month in months:
        close_month(spark, data_dir, month, database)
    whole = [(name, None) for name in (*wh.SNAPSHOT_ORDER, *GUEST_REPORTS)]
    expected = spark.createDataFrame(whole + [(name, m) for name in MONTHLY_TABLES for m in sorted(set(months))], "table_name string, month string")
    counts = [
        wh.warehouse_scan(spark, database, name)
        .groupBy((F.col("month") if name in MONTHLY_TABLES else F.lit(None).cast("string")).alias("month"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "month", "row_count")
        for name in (*wh.SNAPSHOT_ORDER, *GUEST_REPORTS, *MONTHLY_TABLES)
    ]
    found = reduce(DataFrame.unionByName, counts).select(F.col("table_name").alias("t"), F.col("month").alias("m"), "row_count")
    same = (F.col("table_name") == F.col("t")) & F.col("month").eqNullSafe(F.col("m"))
    return expected.join(F.broadcast(found), same, "left").select("table_name", "month", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
