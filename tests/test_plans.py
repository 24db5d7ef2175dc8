"""Physical-plan checks: no Python evaluation, no Cartesian products, and
month filters and column pruning reaching the Parquet scan."""

import pytest

from roomledger.operators import stays
from roomledger.plans import calendar as cal_jobs
from roomledger.plans import reports
from roomledger.plans import reviews as review_jobs
from support import data_dir

BATCH_JOBS = [
    reports.monthly_occupancy,
    reports.occupancy_series,
    reports.hotel_monthly_occupancy,
    reports.stay_live_days,
    reports.room_activity,
    reports.room_type_lookup,
    reports.guest_stays,
    reports.top_guests_by_spend,
    reports.in_house_daily,
    reports.hotel_daily_occupancy,
    reports.revenue_per_available_room,
    reports.room_report_by_room,
    reports.repeat_guests,
    reports.approx_guests_by_hotel_quarter,
    reports.booking_conversion,
    reports.cancellation_report,
    reports.no_show_bookings,
    review_jobs.parse_reviews,
    review_jobs.review_vs_occupancy,
    review_jobs.daily_review_stats,
    cal_jobs.calendar_attributes,
    cal_jobs.stay_durations,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df, capsys, mode="extended"):
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out.split("== Physical Plan ==")[-1]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, job, capsys):
    plan = plan_text(job(spark, data_dir("sf0.001")), capsys)
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_month_filter_and_pruning_reach_the_scan(spark, capsys):
    plan = plan_text(reports.stay_live_days(spark, data_dir("sf0.001")), capsys, "formatted")
    stay_scan = next(block for block in plan.split("\n\n") if "Scan parquet" in block and "stay.parquet" in block)
    pushed = next(line for line in stay_scan.splitlines() if line.startswith("PushedFilters"))
    read = next(line for line in stay_scan.splitlines() if line.startswith("ReadSchema"))
    assert "LessThan(checking_time" in pushed and "GreaterThanOrEqual(true_chkout_time" in pushed
    assert "room_money" not in read


def test_warehouse_copies_join_without_shuffling_the_tables(spark, capsys):
    from roomledger.session import run_database
    from roomledger.sources.operational import read_table
    from roomledger.sources.warehouse import snapshot_refresh, warehouse_scan

    folder = data_dir("sf0.001")
    db = run_database(spark, "test_buckets")
    snapshot_refresh(spark, lambda n: read_table(spark, folder, n), db, tables=("check_in", "stay"), num_buckets=4)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = stays.monthly_occupancy(warehouse_scan(spark, db, "check_in"), warehouse_scan(spark, db, "stay"), "201703")
        plan = plan_text(report, capsys, "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    tree = plan.split("\n\n")[0]
    join_subtree = tree[tree.index("SortMergeJoin"):]
    assert "Exchange" not in join_subtree


@pytest.mark.parametrize("limit,broadcast", [(1_000_000, True), (10, False)])
def test_room_list_is_broadcast_only_under_the_size_limit(spark, capsys, limit, broadcast):
    from roomledger.operators.dimensions import join_dimension
    from roomledger.sources.operational import Sources

    t = Sources(spark, data_dir("sf0.001"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_dimension(t.booked_room, t.room_info.select("roominfo_id", "hotel_id"), "roominfo_id", "left", limit)
        plan = plan_text(joined, capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert ("BroadcastHashJoin" in plan) is broadcast
    assert ("SortMergeJoin" in plan) is not broadcast


def test_heavy_accounts_skip_the_shuffle_join(spark, capsys):
    from roomledger.operators.dimensions import skew_split_join
    from roomledger.sources.operational import Sources

    t = Sources(spark, data_dir("sf0.01"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = skew_split_join(
            t.booking.select("booking_id", "customer_id"), t.guest.select("customer_id"), "customer_id", "left_semi"
        )
        plan = plan_text(joined, capsys)
        assert joined.count() == t.booking.join(t.guest.select("customer_id"), "customer_id", "left_semi").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
