"""Report jobs over the operational tables of one export folder.

Jobs marked "warehouse" register the folder's tables in a catalog database
and read them by database and table name, and save their result as a
catalog table unless it exists, as the reporting warehouse does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomledger.operators import bookings as bk
from roomledger.operators import forecast as fc
from roomledger.operators import guest_value as gv
from roomledger.operators import guests as gu
from roomledger.operators import overbooking as ob
from roomledger.operators import rooms as rm
from roomledger.operators import stays as st
from roomledger.operators import survival as sv
from roomledger.session import run_database, shared_dir, target_database, use_utc
from roomledger.sources.operational import Sources, read_table
from roomledger.sources.warehouse import attach_sources, materialize_report, qualified, warehouse_scan

REPORT_MONTH = "201703"
AUDIT_INSTANT = "2017-03-15 00:00:00"


def _src(spark: SparkSession, data_dir: str) -> Sources:
    use_utc(spark)
    return Sources(spark, data_dir)


def _warehouse(
    spark: SparkSession, data_dir: str, names: tuple[str, ...], database: str | None = None
) -> tuple[str, list[DataFrame]]:
    """The warehouse database for a report, and the tables that it reads.

    They come from ``database`` if given (for example one filled by
    ``snapshot_refresh``, whose check-in and stay copies are co-located).  Otherwise
    a new database takes the report, and the tables are those of the export folder,
    or of the operational database that ``data_dir`` is the JDBC URL of.
    """
    use_utc(spark)
    if not database:
        database = run_database(spark, "reports")
        if data_dir.startswith("jdbc:"):
            return database, [read_table(spark, data_dir, name) for name in names]
        attach_sources(spark, data_dir, database, names)
    return database, [warehouse_scan(spark, database, name) for name in names]


def _saved(spark: SparkSession, report: DataFrame, database: str, table: str) -> DataFrame:
    name = qualified(database, table)
    materialize_report(report, name, mode="ignore")
    return spark.table(name)


# -- stays and occupancy ---------------------------------------------------


def checkin_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _src(spark, data_dir)
    return st.checkin_stays(t.check_in, t.stay)


def stays_overlapping_month(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return st.stays_overlapping_month(_src(spark, data_dir).stay, month)


def stays_within_month(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return st.stays_within_month(_src(spark, data_dir).stay, month)


def stay_live_days(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    t = _src(spark, data_dir)
    return st.stay_live_days(t.check_in, t.stay, month)


def stay_live_days_strict(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    t = _src(spark, data_dir)
    return st.stay_live_days(t.check_in, t.stay, month, strict=True)


def monthly_occupancy(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH, database: str | None = None
) -> DataFrame:
    """Warehouse job: occupancy per month, hotel and room for ``month``."""
    _, (check_in, stay) = _warehouse(spark, data_dir, ("check_in", "stay"), database)
    return st.monthly_occupancy(check_in, stay, month)


def monthly_occupancy_strict(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    t = _src(spark, data_dir)
    return st.monthly_occupancy(t.check_in, t.stay, month, strict=True)


def occupancy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _src(spark, data_dir)
    return st.occupancy_series(t.check_in, t.stay)


def hotel_monthly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _src(spark, data_dir)
    return st.hotel_monthly_occupancy(st.occupancy_series(t.check_in, t.stay), t.room_info)


def revenue_per_available_room(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _src(spark, data_dir)
    return st.revenue_per_available_room(t.check_in, t.stay, t.room_info)


def hotel_revenue_ranking(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    t = _src(spark, data_dir)
    return st.hotel_revenue_ranking(st.monthly_occupancy(t.check_in, t.stay, month))


def stay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.stay_dedup(_src(spark, data_dir).stay)


def double_booked_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _src(spark, data_dir)
    return st.double_booked_rooms(t.stay, t.room_info)


def open_stays(spark: SparkSession, data_dir: str, instant: str = AUDIT_INSTANT) -> DataFrame:
    t = _src(spark, data_dir)
    return st.open_stays(st.checkin_stays(t.check_in, t.stay), instant)


def in_house_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _src(spark, data_dir)
    return st.in_house_daily(st.checkin_stays(t.check_in, t.stay))


def hotel_daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _src(spark, data_dir)
    return st.hotel_daily_occupancy(st.in_house_daily(st.checkin_stays(t.check_in, t.stay)), t.room_info)


def arrivals_departures_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _src(spark, data_dir)
    return st.arrivals_departures_daily(st.checkin_stays(t.check_in, t.stay))


def stay_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _src(spark, data_dir)
    return st.stay_length_histogram(st.checkin_stays(t.check_in, t.stay))


# -- guests ----------------------------------------------------------------


def _guest_stays(t) -> DataFrame:
    return gu.guest_stays(t.guest, t.booking, t.check_in, t.stay)


def guest_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return _guest_stays(_src(spark, data_dir))


def guest_summary(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Warehouse job: chain-wide guest totals, saved as ``guest_summary``."""
    names = ("guest", "booking", "check_in", "stay")
    db, tables = _warehouse(spark, data_dir, names, database)
    stays = gu.guest_stays(*tables)
    return _saved(spark, gu.guest_summary(stays), db, "guest_summary")


def hotel_guest_summary(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Guest totals per hotel, saved as ``hotel_guest_summary``."""
    names = ("guest", "booking", "check_in", "stay")
    db, tables = _warehouse(spark, data_dir, names, database)
    stays = gu.guest_stays(*tables)
    return _saved(spark, gu.hotel_guest_summary(stays), db, "hotel_guest_summary")


def guest_summary_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return gu.guest_summary_by_month(_guest_stays(_src(spark, data_dir)))


def approx_guests_by_hotel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return gu.approx_guests_by_hotel_month(_guest_stays(_src(spark, data_dir)))


def approx_guests_by_hotel_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return gu.approx_guests_by_hotel_quarter(gu.guest_sketches(_guest_stays(_src(spark, data_dir))))


def top_guests_by_spend(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    return gu.top_guests_by_spend(_guest_stays(_src(spark, data_dir)), top)


def repeat_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    return gu.repeat_guests(_guest_stays(_src(spark, data_dir)))


def guest_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return gu.guest_retention(_guest_stays(_src(spark, data_dir)))


def guest_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return gu.guest_clusters(_src(spark, data_dir).guest)


def guest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of each person for loyalty offers."""
    shared_dir(spark)
    t = _src(spark, data_dir)
    return gv.guest_value(gu.guest_clusters(t.guest), _guest_stays(t))


# -- reservations ----------------------------------------------------------


def bookings_within_month(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return rm.bookings_within_month(_src(spark, data_dir).booked_room, month)


def no_show_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _src(spark, data_dir)
    return bk.no_show_bookings(t.booking, t.booked_room, t.check_in)


def cancellation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _src(spark, data_dir)
    return bk.cancellation_report(t.booked_room, t.room_info)


def reservation_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _src(spark, data_dir)
    return sv.reservation_survival(t.booked_room, t.stay, t.room_info)


def booking_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _src(spark, data_dir)
    return bk.booking_conversion(t.booked_room, t.stay, t.room_info)


def booking_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _src(spark, data_dir)
    return bk.booking_lead_time(t.booked_room, t.stay)


def fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.fee_quantiles(_src(spark, data_dir).check_in)


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _src(spark, data_dir)
    return bk.booking_pace(t.booked_room, t.room_plan, t.room_info)


def overbooking_limits(spark: SparkSession, data_dir: str, as_of: str = "2018-06-01") -> DataFrame:
    t = _src(spark, data_dir)
    return ob.overbooking_limits(t.booked_room, t.room_plan, t.room_info, as_of)


def occupancy_forecast(spark: SparkSession, data_dir: str, as_of: str = "2018-06-01") -> DataFrame:
    t = _src(spark, data_dir)
    return fc.occupancy_forecast(t.check_in, t.stay, t.booked_room, t.room_plan, t.room_info, as_of)


def cancellation_model(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Fit the cancellation model on resolved reservations and score the
    open ones: ``bookedroom_id, booking_id, hotel_id, cancel_probability``.

    With ``as_of`` (a date like ``2018-12-01``) only reservations arriving on
    that day or later are open; older ones without a stay were never used.
    """
    t = _src(spark, data_dir)
    model, features = bk.cancellation_model(t.booked_room, t.booking, t.room_info)
    return bk.score_open_reservations(model, features, as_of)


# -- rooms -----------------------------------------------------------------


def room_nights(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return rm.room_nights(_src(spark, data_dir).stay, month)


def room_bookings(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return rm.room_bookings(_src(spark, data_dir).booked_room, month)


def room_activity(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    t = _src(spark, data_dir)
    return rm.room_activity(t.stay, t.booked_room, t.check_in, month)


def room_report(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH, database: str | None = None
) -> DataFrame:
    """Warehouse job: the per-stay room report, saved as ``room_report``."""
    names = ("stay", "booked_room", "check_in")
    db, tables = _warehouse(spark, data_dir, names, database)
    report = rm.room_report(*tables, month)
    return _saved(spark, report, db, "room_report")


def room_report_by_room(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    t = _src(spark, data_dir)
    return rm.room_report(t.stay, t.booked_room, t.check_in, month, grain="room")


def _typed_report(t, month: str) -> DataFrame:
    return rm.room_type_lookup(rm.room_report(t.stay, t.booked_room, t.check_in, month), t.room_info)


def room_type_lookup(spark: SparkSession, data_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return _typed_report(_src(spark, data_dir), month)


def room_type_report(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH, database: str | None = None
) -> DataFrame:
    """Room-type roll-up, saved as ``room_type_report`` of ``database`` unless it exists there."""
    use_utc(spark)
    db = target_database(spark, "reports", database)
    report = rm.room_type_report(_typed_report(_src(spark, data_dir), month), month)
    return _saved(spark, report, db, "room_type_report")


def hotel_report(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH, database: str | None = None
) -> DataFrame:
    """Hotel roll-up, saved as ``hotel_report`` of ``database`` unless it exists there."""
    use_utc(spark)
    db = target_database(spark, "reports", database)
    report = rm.hotel_report(_typed_report(_src(spark, data_dir), month), month)
    return _saved(spark, report, db, "hotel_report")
