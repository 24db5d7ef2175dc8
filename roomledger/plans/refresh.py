"""Lasting tables that each new snapshot of the operational tables brings up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions import calendar as cal
from roomledger.operators import guests as gu
from roomledger.operators import refresh as rf
from roomledger.operators import stays as st
from roomledger.session import shared_dir, target_database, use_utc
from roomledger.sources import periods as pd
from roomledger.sources import warehouse as wh
from roomledger.sources.operational import Sources

SERIES = "occupancy_series"


def refresh_occupancy(spark: SparkSession, database: str, check_in: DataFrame, stay: DataFrame) -> DataFrame:
    """Take in new snapshots of ``check_in`` and ``stay``; returns what changed in the series.

    The database keeps the last snapshots beside the series, a table partitioned by
    month.  Only the months and rooms that the differences touch are computed anew, and
    only the months that change are written.  The snapshots are replaced last, so a run
    that failed is made good by the next one.  The first run fills the series.

    A row of the result is a key (``month``, ``hotel_id``, ``roominfo_id``) whose row was
    ``added``, ``changed`` or ``removed``, with its values after the refresh.
    """
    shared_dir(spark)
    table, snapshots = wh.qualified(database, SERIES), {"check_in": check_in, "stay": stay}
    if not spark.catalog.tableExists(table):
        empty = st.occupancy_series(check_in, stay).limit(0).select(*rf.SERIES_KEY[1:], *rf.SERIES_VALUES, "month")
        empty.write.format("parquet").partitionBy("month").saveAsTable(table)
    old = {name: spark.table(wh.qualified(database, name)) if spark.catalog.tableExists(f"{database}.{name}") else df.limit(0) for name, df in snapshots.items()}
    touched = rf.touched_months(old["check_in"], old["stay"], check_in, stay).checkpoint()
    after = rf.occupancy_in(check_in, stay, touched).checkpoint()
    stored = spark.table(table)
    rooms = touched.select(cal.yyyymm(F.col("m0")).alias("month"), "roominfo_id")
    changes = rf.series_changes(stored.join(rooms, ["month", "roominfo_id"], "left_semi"), after).checkpoint()
    months = [r["month"] for r in changes.select("month").distinct().collect()]
    if months:
        wh.replace_partitions(rf.refreshed_months(stored, after, touched, months), table, "month", months)
    wh.snapshot_refresh(spark, snapshots.__getitem__, database, tuple(snapshots))
    return changes


def occupancy_refresh(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Refresh the occupancy series of a lasting database from the tables as they are now."""
    use_utc(spark)
    t = Sources(spark, data_dir)
    return refresh_occupancy(spark, target_database(spark, "occupancy", database), t.check_in, t.stay)


def reservation_periods(spark: SparkSession, data_dir: str, month: str, database: str | None = None) -> DataFrame:
    """Take in the booked rooms as they are in ``month``; returns their whole history."""
    use_utc(spark)
    table = wh.qualified(target_database(spark, "history", database), "booked_room_periods")
    pd.take_snapshot(Sources(spark, data_dir).booked_room, table, month)
    return pd.periods(spark, table)


def erase_guests(spark: SparkSession, database: str, kept: DataFrame) -> None:
    """Erase the personal data of all guests but ``kept`` in the register and its history.

    Only months that still hold such data are written.  What is kept between the steps
    has been erased already, and the files of earlier versions are deleted, so no copy of
    an erased value is left in these tables.
    """
    register, history = (wh.qualified(database, name) for name in ("guest", "guest_history"))
    cleared = gu.without_personal_data(spark.table(register), kept).checkpoint()
    cleared.write.insertInto(register, overwrite=True)
    held = spark.table(history)
    named = F.coalesce(*(F.col(c).cast("string") for c in held.columns if c not in ("customer_id", "month"))).isNotNull()
    months = [r["month"] for r in held.where(named).join(kept, "customer_id", "left_anti").select("month").distinct().collect()]
    if months:
        # the months read are those replaced, once all of them have been written anew
        wh.overwrite_partitions(gu.without_personal_data(held.where(F.col("month").isin(months)), kept), history)
    for table in (register, history):
        spark.catalog.refreshTable(table)


def guest_erasure(
    spark: SparkSession, data_dir: str, before: str = "2018-01-01", months: tuple[str, ...] = ("201703", "201704"), database: str | None = None
) -> DataFrame:
    """Erase the personal data of guests who are gone since ``before``; returns the register.

    A guest stays if they booked, arrived or left on that day or later, or are still in
    house.  All others keep their ``customer_id`` alone, so the guest reports keep their
    totals.  A lasting ``database`` has its register and history already; without one, both
    are made first, the history for ``months``.
    """
    use_utc(spark)
    shared_dir(spark)
    t = Sources(spark, data_dir)
    if database is None:
        database = target_database(spark, "register")
        wh.snapshot_refresh(spark, lambda name: getattr(t, name), database, ("guest",))
        wh.create_history_tables(spark, database)
        for month in months:
            wh.monthly_load(spark, t.guest, database, "guest_history", month)
    stays = gu.guest_stays(t.guest, t.booking, t.check_in, t.stay)
    erase_guests(spark, database, gu.guests_since(t.booking, stays, before).checkpoint())
    return wh.warehouse_scan(spark, database, "guest")
