"""Warehouse loads, snapshots, scans and exports: read-back and rerun checks."""

import datetime as dt
import uuid
from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F

from roomledger.operators import validation
from roomledger.plans import reports
from roomledger.plans import warehouse as jobs
from roomledger.session import run_database
from roomledger.sources import schemas
from roomledger.sources import warehouse as wh
from roomledger.sources.operational import Sources, partitioned_scan, read_table, slice_predicates
from support import data_dir, diff, duck

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def odd(spark):
    return Sources(spark, data_dir("odd"))


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_table_scan_keeps_every_row(spark, odd):
    got = jobs.ops_table_scan(spark, data_dir("odd"))
    assert [f.name for f in got.schema.fields] == [f.name for f in schemas.STAY.fields]
    assert diff(got, duck("SELECT * FROM stay", data_dir("odd"))) == ""


@pytest.mark.parametrize("lower,upper,n", [(0, 10_000_000_000, 4), (5_000_000_100, 5_000_000_300, 3), (1, 2, 7), (9, 9, 2)])
def test_partitioned_scan_is_a_whole_read(spark, lower, upper, n):
    folder = data_dir("odd")
    got = partitioned_scan(spark, folder, "booked_room", "bookedroom_id", lower, upper, n)
    assert same_rows(got, read_table(spark, folder, "booked_room"))


def test_slice_predicates_cover_each_value_once(spark):
    df = spark.createDataFrame([(v,) for v in [None, -5, 0, 3, 9, 10, 11, 99]], "k long")
    preds = slice_predicates("k", 0, 10, 3)
    counts = [df.where(p).count() for p in preds]
    assert len(preds) == 3 and sum(counts) == df.count()


def test_snapshot_refresh_replaces_whole_tables(spark):
    folder = data_dir("odd")
    db = run_database(spark, "test_snapshot")

    def read(name):
        return read_table(spark, folder, name)

    first = {r.table_name: r.row_count for r in wh.snapshot_refresh(spark, read, db).collect()}
    second = {r.table_name: r.row_count for r in wh.snapshot_refresh(spark, read, db).collect()}
    assert first == second == {n: read(n).count() for n in wh.SNAPSHOT_ORDER}
    assert same_rows(wh.warehouse_scan(spark, db, "check_in"), read("check_in"))


def test_monthly_load_appends_and_overwrite_replaces_one_partition(spark, odd):
    db = run_database(spark, "test_history")
    wh.create_history_tables(spark, db)
    table = "booked_room_history"
    n = odd.booked_room.count()
    wh.monthly_load(spark, odd.booked_room, db, table, "201702")
    wh.monthly_load(spark, odd.booked_room, db, table, "201703")
    assert wh.monthly_load(spark, odd.booked_room, db, table, "201703").count() == 2 * n
    assert wh.monthly_load(spark, odd.booked_room, db, table, "201703", overwrite=True).count() == n
    assert wh.monthly_load(spark, odd.booked_room, db, table, "201703", overwrite=True).count() == n
    stored = spark.table(wh.qualified(db, table))
    assert stored.where(F.col("month") == "201702").count() == n
    row = stored.where(F.col("month") == "201703").orderBy("bookedroom_id").first()
    assert isinstance(row.room_money, float) and isinstance(row.booktime, dt.date)


def test_guest_load_keeps_text(spark, odd):
    got = jobs.monthly_guest_load(spark, data_dir("odd"), "201703").drop("month")
    assert same_rows(got, odd.guest)


def test_materialize_ignore_keeps_first_rows(spark):
    folder = data_dir("sf0.001")
    kept = jobs.materialize_report(spark, folder, ("201703", "201704"), "ignore")
    replaced = jobs.materialize_report(spark, folder, ("201703", "201704"), "overwrite")
    assert {r.month for r in kept.select("month").distinct().collect()} == {"201703"}
    assert {r.month for r in replaced.select("month").distinct().collect()} == {"201704"}


def test_conform_selects_by_name(spark, odd):
    shuffled = odd.booked_room.select(*reversed(odd.booked_room.columns)).withColumn("extra", F.lit(1))
    got = wh.conform_booked_rooms(shuffled)
    assert got.columns == [f.name for f in schemas.BOOKED_ROOM.fields]
    assert same_rows(got, odd.booked_room)


def test_wide_column_cells(spark):
    rows = [
        (1, "全日房", Decimal("378.70"), dt.datetime(2017, 3, 1, 9, 0, 0, 120000, tzinfo=UTC), 0, Decimal("-5.00"),
         "", 7, None, 3, dt.datetime(2017, 3, 2, 9, 0, tzinfo=UTC), None),
    ]
    cells = {r.qualifier: r.value for r in wh.wide_column_export(spark.createDataFrame(rows, schemas.BOOKED_ROOM)).collect()}
    assert cells == {
        "livetype": "全日房",
        "room_money": "378.70",
        "booktime": "2017-03-01 09:00:00.12",
        "bookvalid_flag": "0",
        "paymoney": "-5.00",
        "disable_reason": "",
        "booking_id": "7",
        "disable_staff_id": "3",
        "disable_time": "2017-03-02 09:00:00",
    }


def test_wide_column_export_written_in_key_order(spark, odd):
    out = jobs.wide_column_export(spark, data_dir("odd"))
    non_null = sum(odd.booked_room.select(F.count(c)).first()[0] for c in odd.booked_room.columns[1:])
    assert out.count() == non_null
    files = out.withColumn("f", F.input_file_name()).groupBy("f").agg(F.min("row_key").alias("lo"), F.max("row_key").alias("hi"))
    ranges = sorted((r.lo, r.hi) for r in files.collect())
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_validation_quarantines_offending_rows(spark, odd):
    db = run_database(spark, "test_quarantine")
    tables = {n: getattr(odd, n) for n in ("guest", "booking", "booked_room", "check_in", "stay", "room_info")}
    counts = {(r.table_name, r.rule): r.violations for r in validation.quarantine(spark, tables, db).collect()}
    assert set(counts) == set(validation.RULES)
    stored = spark.table(wh.qualified(db, "quarantine_stay")).where(F.col("rule") == "open_stay")
    assert stored.count() == counts[("stay", "open_stay")] == odd.stay.where(F.col("true_chkout_time").isNull()).count()


def test_reports_read_the_same_from_a_snapshot_warehouse(spark):
    from roomledger.plans import reports

    folder = data_dir("odd")
    db = run_database(spark, "test_snapshot_reports")
    wh.snapshot_refresh(spark, lambda name: read_table(spark, folder, name), db, num_buckets=4)
    assert same_rows(reports.monthly_occupancy(spark, folder, database=db), reports.monthly_occupancy(spark, folder))
    from_snapshot = reports.guest_summary(spark, folder, database=db).collect()
    assert from_snapshot == reports.guest_summary(spark, folder).collect()


def test_loads_into_a_named_database_last(spark):
    folder, db = data_dir("odd"), f"lasting_{uuid.uuid4().hex[:8]}"
    rows = read_table(spark, folder, "booked_room").count()
    for runs in (1, 2):
        assert jobs.monthly_booked_room_load(spark, folder, "201703", database=db).count() == runs * rows
    assert jobs.monthly_load_overwrite(spark, folder, "201704", database=db).count() == rows
    assert jobs.monthly_booked_room_load(spark, folder, "201705", database=db).count() == rows
    assert spark.table(f"{db}.booked_room_history").count() == 4 * rows
    first, second = (jobs.snapshot_refresh(spark, folder, database=db).collect() for _ in range(2))
    assert first == second


def test_saved_reports_keep_their_first_rows(spark):
    folder, db = data_dir("sf0.001"), f"reports_{uuid.uuid4().hex[:8]}"
    for job in (reports.room_type_report, reports.hotel_report):
        first = job(spark, folder, "201703", database=db).collect()
        assert sorted(job(spark, folder, "201801", database=db).collect(), key=str) == sorted(first, key=str)


def test_a_snapshot_has_one_file_per_bucket(spark, monkeypatch):
    folder, db = data_dir("sf0.01"), run_database(spark, "test_buckets")
    monkeypatch.setattr(wh, "BUCKET_ROWS", 1000)
    most = max(read_table(spark, folder, n).count() for n in wh.CO_LOCATED)
    wh.snapshot_refresh(spark, lambda n: read_table(spark, folder, n), db, tables=tuple(wh.CO_LOCATED))
    for name in wh.CO_LOCATED:
        files = spark.table(f"{db}.{name}").inputFiles()
        assert len(files) == -(-most // 1000) > 2


def test_database_source_is_read_in_slices(spark, monkeypatch):
    folder, asked = data_dir("odd"), []

    def jdbc(self, url, table, predicates=None, properties=None):
        """Answers from exported files what a database would."""
        asked.append((url, predicates, properties))
        if predicates is None:
            rows = read_table(spark, folder, table.split(" FROM ")[1].split(")")[0])
            return rows.agg(F.min(rows.columns[0]).alias("low"), F.max(rows.columns[0]).alias("high"))
        return reduce(DataFrame.unionAll, [read_table(spark, folder, table).where(p) for p in predicates])

    monkeypatch.setattr(DataFrameReader, "jdbc", jdbc)
    spark.conf.set("spark.roomledger.jdbc.user", "reader")
    spark.conf.set("spark.roomledger.jdbc.slices", "5")
    assert same_rows(jobs.ops_table_scan(spark, "jdbc:test", "stay"), read_table(spark, folder, "stay"))
    url, predicates, properties = asked[-1]
    assert url == "jdbc:test" and len(predicates) == 5 and properties == {"user": "reader"}
    for report in (reports.monthly_occupancy, reports.guest_summary, reports.hotel_guest_summary, reports.room_report):
        assert same_rows(report(spark, "jdbc:test"), report(spark, folder))


def test_month_end_close_repeats_without_change(spark):
    folder, db = data_dir("sf0.001"), f"close_{uuid.uuid4().hex[:8]}"
    once = {(r.table_name, r.month): r.row_count for r in jobs.month_end_close(spark, folder, ("201703", "201704"), db).collect()}
    again = {(r.table_name, r.month): r.row_count for r in jobs.month_end_close(spark, folder, ("201704",), db).collect()}
    assert len(once) == 20 and len(again) == 14 and again.items() <= once.items()
    assert once["guest_history", "201703"] == once["guest", None] == read_table(spark, folder, "guest").count()
    assert once["monthly_occupancy", "201703"] == reports.monthly_occupancy(spark, folder, "201703").count()
    assert once["hotel_report", "201704"] == reports.hotel_report(spark, folder, "201704").count()
    assert spark.table(f"{db}.guest_history").count() == 2 * once["guest", None]
