"""Small hand-built cases for the rules that differ from the obvious code."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roomledger.operators import calendar_jobs as cj
from roomledger.operators import dimensions
from roomledger.operators import bookings, guests, reviews, rooms, stays
from roomledger.sources import schemas

UTC = dt.timezone.utc


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC) if s else None


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


CLIP_CASES = [
    # check-in, check-out, default days, strict days (None: dropped)
    ("2017-03-05 14:00", "2017-03-08 11:00", 3, 3),
    ("2017-02-26 14:00", "2017-03-04 11:00", 3, 3),
    ("2017-03-29 14:00", "2017-04-03 11:00", 3, 3),
    ("2017-03-10 09:00", "2017-03-10 18:00", 1, 1),
    ("2017-02-20 14:00", "2017-04-05 11:00", 32, 31),
    ("2017-02-27 14:00", "2017-03-01 11:00", 1, 0),
    ("2017-03-31 14:00", "2017-04-02 11:00", 1, 1),
    ("2017-03-05 14:00", None, None, None),
    ("2017-04-01 00:00", "2017-04-02 11:00", None, None),
]


@pytest.fixture
def clip_tables(spark):
    stay_rows = [(100 + i, 10 + i, 7, ts(a), ts(b), Decimal("100.00")) for i, (a, b, _, _) in enumerate(CLIP_CASES)]
    checkin_rows = [(10 + i, None, 1, Decimal("50.00")) for i in range(len(CLIP_CASES))]
    return frame(spark, schemas.CHECK_IN, checkin_rows), frame(spark, schemas.STAY, stay_rows)


@pytest.mark.parametrize("strict", [False, True])
def test_stay_clipping_march(spark, clip_tables, strict):
    check_in, stay = clip_tables
    got = {r.checkin_room_id: r.live_days for r in stays.stay_live_days(check_in, stay, "201703", strict).collect()}
    want = {100 + i: (s if strict else d) for i, (_, _, d, s) in enumerate(CLIP_CASES) if d is not None}
    assert got == want


def test_occupancy_aggregates_clipped_days(spark, clip_tables):
    check_in, stay = clip_tables
    (row,) = stays.monthly_occupancy(check_in, stay, "201703").collect()
    assert row.sum_live_days == 3 + 3 + 3 + 1 + 32 + 1 + 1
    assert row.all_days == 31 and row.sum_money == Decimal("350.00")
    assert row.live_rate == pytest.approx(44 / 31)


def test_strict_days_add_up_to_nights_over_all_months(spark, clip_tables):
    check_in, stay = clip_tables
    multi_day = stay.where(F.to_date("true_chkout_time") > F.to_date("checking_time"))
    total = stays.occupancy_series(check_in, multi_day, strict=True).agg(F.sum("sum_live_days")).first()[0]
    nights = multi_day.agg(F.sum(F.datediff(F.to_date("true_chkout_time"), F.to_date("checking_time")))).first()[0]
    assert total == nights


@pytest.fixture
def fan_out(spark):
    stay = frame(
        spark,
        schemas.STAY,
        [
            (1, 11, 500, ts("2017-03-10 14:00"), ts("2017-03-12 11:00"), Decimal("100.00")),
            (2, 12, 500, ts("2017-01-10 14:00"), ts("2017-01-11 11:00"), Decimal("120.00")),
        ],
    )
    check_in = frame(spark, schemas.CHECK_IN, [(11, None, 3, Decimal("180.00")), (12, None, 3, Decimal("90.00"))])
    booked = frame(
        spark,
        schemas.BOOKED_ROOM,
        [(1, "x", Decimal("100.00"), ts("2017-03-01 09:00"), 1, None, None, 7, 500, None, None, 1)],
    )
    room_info = frame(spark, schemas.ROOM_INFO, [(500, 2, 3, "812")])
    return stay, booked, check_in, room_info


def test_room_report_per_stay_grain(spark, fan_out):
    stay, booked, check_in, room_info = fan_out
    rows = rooms.room_report(stay, booked, check_in, "201703").collect()
    assert sorted((r.booked_nights, r.stayed_nights, r.list_revenue, r.actual_revenue) for r in rows) == [
        (1, 2, Decimal("200.00"), Decimal("180.00")),
        (1, 2, Decimal("200.00"), Decimal("360.00")),
    ]
    typed = rooms.room_type_lookup(rooms.room_report(stay, booked, check_in, "201703"), room_info)
    (t,) = rooms.room_type_report(typed, "201703").collect()
    assert (t.rooms, t.booked_nights, t.stayed_nights) == (1, 2, 4)
    assert (t.list_revenue, t.actual_revenue) == (Decimal("400.00"), Decimal("540.00"))
    (h,) = rooms.hotel_report(typed, "201703").collect()
    assert (h.room_types, h.rooms, h.stayed_nights, h.actual_revenue) == (1, 1, 4, Decimal("540.00"))


def test_room_report_per_room_grain(spark, fan_out):
    stay, booked, check_in, _ = fan_out
    (r,) = rooms.room_report(stay, booked, check_in, "201703", grain="room").collect()
    assert (r.booked_nights, r.stayed_nights, r.list_revenue, r.actual_revenue) == (
        1,
        2,
        Decimal("200.00"),
        Decimal("540.00"),
    )


def test_guest_spend_counts_bill_per_room(spark):
    guest = frame(spark, schemas.GUEST, [(1, "a", None, None, None, None, None, None, None, None)])
    booking = frame(spark, schemas.BOOKING, [(5, 1, ts("2017-01-01 10:00"), "20170102")])
    check_in = frame(spark, schemas.CHECK_IN, [(9, 5, 2, Decimal("300.00"))])
    stay = frame(
        spark,
        schemas.STAY,
        [
            (1, 9, 70, ts("2017-01-02 14:00"), ts("2017-01-04 11:00"), Decimal("1.00")),
            (2, 9, 71, ts("2017-01-02 14:00"), ts("2017-01-04 11:00"), Decimal("1.00")),
        ],
    )
    (row,) = guests.guest_summary(guests.guest_stays(guest, booking, check_in, stay)).collect()
    assert tuple(row) == (1, 4, 4.0, Decimal("600.00"), 600.0)
    (empty,) = guests.guest_summary(guests.guest_stays(guest, booking, check_in, stay.limit(0))).collect()
    assert tuple(empty) == (0, None, None, None, None)


# Review lines made up for the test, in the wire format.
LINES = [
    ("web|1|fine|4|4|4|4|4", "ok", None),
    ("web|1|so-so|3|1|2|3|4", "ok", reviews.wire.MEDIUM_RISK),
    ("web|1||1|1|1|1|1", "ok", reviews.wire.HIGH_RISK),
    ("web|1|ok|5|5|5|5|5|extra", "ok", None),
    ("web|1|short|2", "too_few_fields", None),
    ("web|1|a|b|2|2|2|2|2", "bad_number", None),
    ("web| 7 |pad|+2|\t3|4 |5\r\n|1", "ok", reviews.wire.HIGH_RISK),
    ("web|1|x|4.5|1|1|1|1", "bad_number", None),
    ("web|1|x|五|1|1|1|1", "bad_number", None),
    ("web|99999999999|x|1|1|1|1|1", "bad_number", None),
]


@pytest.fixture
def feed(spark):
    rows = [(i, 0, ts("2017-03-05 10:00"), line) for i, (line, _, _) in enumerate(LINES)]
    return frame(spark, schemas.REVIEW_FEED, rows)


def test_parse_and_rejects_split_the_feed(spark, feed):
    parsed = {r.feed_offset for r in reviews.parse_reviews(feed).collect()}
    rejected = {r.feed_offset: r.reason for r in reviews.review_rejects(feed).collect()}
    assert parsed == {i for i, (_, k, _) in enumerate(LINES) if k == "ok"}
    assert rejected == {i: k for i, (_, k, _) in enumerate(LINES) if k != "ok"}
    padded = reviews.parse_reviews(feed).where(F.col("feed_offset") == 6).first()
    assert (padded.hotel_id, padded.comment, padded.sum_score, padded.security_score) == (7, "pad", 2, 5)


def test_risk_levels(spark, feed):
    got = {(r.comment, r.risk_level, r.day) for r in reviews.review_risk(reviews.parse_reviews(feed)).collect()}
    want = {
        (line.split("|")[2], risk, dt.date(2017, 3, 5)) for line, kind, risk in LINES if kind == "ok" and risk
    }
    assert got == want


def test_daily_stats_average_each_score_from_its_own_column(spark):
    lines = ["web|1|a|5|1|2|3|4", "web|1|b|1|3|4|5|2", "web|2|c|2|2|2|2|2"]
    feed = frame(spark, schemas.REVIEW_FEED, [(i, 0, ts("2017-03-05 10:00"), s) for i, s in enumerate(lines)])
    got = {r.hotel_id: tuple(r)[2:] for r in reviews.daily_review_stats(reviews.parse_reviews(feed)).collect()}
    assert got[1] == (2, 5, 1, 2.0, 3.0, 4.0, 3.0)
    assert got[2] == (1, 2, 2, 2.0, 2.0, 2.0, 2.0)


@pytest.fixture
def times(spark):
    rows = [
        ("2008-12-29 12:30:00", "2009-01-04 23:30:00"),
        ("2009-01-05 00:00:00", "2009-01-05 00:00:00"),
        ("2017-01-31 10:00:00", "2017-02-28 10:00:00"),
        ("2017-01-15 08:00:00", "2017-02-15 08:00:00"),
        ("2017-01-15 08:00:00", "2017-02-16 08:00:00"),
        ("2017-03-01 23:00:00", "2017-03-02 01:00:00"),
        ("2017-03-01 00:00:00", "2017-03-31 00:00:00"),
        ("2017-03-01 00:00:00", None),
    ]
    return spark.createDataFrame([(i, ts(a), ts(b)) for i, (a, b) in enumerate(rows)], "id int, t timestamp, u timestamp")


def test_calendar_attributes(spark, times):
    got = {r.id: r for r in cj.calendar_attributes(times, "t").collect()}
    assert [got[0].week_of_year, got[1].week_of_year] == [52, 1]
    assert got[0].hour12 == 0 and got[0].weekday == 1 and got[0].days_in_month == 31
    weeks = {r.id: r.week_of_year for r in cj.calendar_attributes(times, "u").collect()}
    assert weeks[0] == 52
    hours = {r.id: r.hour12 for r in cj.calendar_attributes(times, "u").collect()}
    assert hours[0] == 11


def test_shift_and_durations(spark, times):
    shifted = {r.id: r.shifted for r in cj.shift_dates(times, "t", "MONTH", 1).collect()}
    assert shifted[2] == dt.datetime(2017, 2, 28, 10, 0)
    d = {r.id: r for r in cj.stay_durations(times, "t", "u").collect()}
    assert (d[3].diff_months, d[4].diff_months) == (1, 2)
    assert d[5].diff_days == 0 and d[5].diff_hours == 2
    assert d[6].diff_minutes == 43_200
    assert d[7].diff_ms is None and d[7].diff_months is None


def test_period_bounds(spark, times):
    r = {x.id: x for x in cj.period_bounds(times, "t").collect()}[2]
    assert r.week_start == dt.datetime(2017, 1, 30, 10, 0) and r.week_end == dt.datetime(2017, 2, 5, 10, 0)
    assert r.day_start == dt.datetime(2017, 1, 31) and r.day_end == dt.datetime(2017, 1, 31, 23, 59, 59, 999000)
    assert r.month_first == dt.datetime(2017, 1, 1, 10, 0) and r.month_last == dt.datetime(2017, 1, 31, 10, 0)


def test_normalize_dates(spark):
    texts = ["20170305", "20170230", "2017-03-05", "03/05/2017", " 20170305", "20170305x", "", None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "booking_id long, arrive_date string")
    got = {r.booking_id: r.arrive_text for r in cj.normalize_dates(df, "arrive_date", prefix="arrive").collect()}
    assert got == {0: "2017-03-05", **{i: None for i in range(1, len(texts))}}


def test_week_calendar(spark):
    df = spark.createDataFrame([(ts("2009-06-01 00:00"),), (ts("2008-02-01 00:00"),)], "t timestamp")
    rows = {(r.year, r.week): r for r in cj.week_calendar(df, "t").collect()}
    assert rows[(2009, 1)].week_start == dt.date(2009, 1, 5) and rows[(2009, 1)].week_end == dt.date(2009, 1, 11)
    assert rows[(2008, 1)].weeks_in_year == 52 and len(rows) == 52 + 52


def test_ranking_shares_ties_and_puts_unknown_fees_last(spark):
    rows = [(1, 7, Decimal("5.00"), 1), (1, 7, Decimal("5.00"), 2), (2, 8, Decimal("10.00"), 3), (3, 9, None, 1), (4, 9, None, 1), (5, 9, Decimal("1.00"), 1), (5, 9, None, 1)]
    occupancy = frame(spark, "hotel_id int, roominfo_id long, sum_money decimal(22,2), sum_live_days long", rows)
    got = {r.hotel_id: (r.revenue_rank, r.sum_money, r.rooms) for r in stays.hotel_revenue_ranking(occupancy).collect()}
    assert got == {
        1: (1, Decimal("10.00"), 1),
        2: (1, Decimal("10.00"), 1),
        5: (3, Decimal("1.00"), 1),
        3: (4, None, 1),
        4: (4, None, 1),
    }


def test_conversion_counts_a_reservation_once_and_keeps_those_without_a_stay(spark):
    def booked(i, valid, room, stay_id):
        return (i, None, None, ts("2017-03-31 23:30"), valid, None, None, 1, room, None, None, stay_id)

    rooms_booked = frame(spark, schemas.BOOKED_ROOM, [booked(1, 1, 7, 50), booked(2, 0, 7, None), booked(3, 1, 7, 99), booked(4, 1, None, None)])
    stay = frame(spark, schemas.STAY, [(50, 1, 7, None, None, None)] * 3)
    got = {tuple(r) for r in bookings.booking_conversion(rooms_booked, stay, frame(spark, schemas.ROOM_INFO, [(7, 1, 4, "701")])).collect()}
    assert got == {(4, "201703", 3, 1, 1, 1 / 3), (None, "201703", 1, 0, 0, 0.0)}


def test_night_audit_ignores_same_day_and_reversed_stays(spark):
    times = [("2017-03-01 23:00", "2017-03-03 01:00"), ("2017-03-02 01:00", "2017-03-02 23:00"), ("2017-03-05 01:00", "2017-03-02 23:00"), ("2017-03-02 01:00", None)]
    stay = frame(spark, schemas.STAY, [(i, 1, 7, ts(a), ts(b), None) for i, (a, b) in enumerate([*times, times[0]])])
    check_in = frame(spark, schemas.CHECK_IN, [(1, None, 4, None)])
    got = {tuple(r) for r in stays.in_house_daily(stays.checkin_stays(check_in, stay)).collect()}
    assert got == {(4, dt.date(2017, 3, d), 1, 2) for d in (1, 2)}


def test_rows_without_a_key_skip_the_join(spark):
    rows_booked = spark.createDataFrame([(i, None if i % 5 else i) for i in range(1000)], "id long, k long")
    keys = spark.range(0, 1000, 10).selectExpr("id AS k", "true AS found")
    with_all = dimensions.left_join_known(rows_booked, keys, "k")
    assert with_all.count() == 1000 and with_all.where("found").count() == 100
    shuffled = dimensions.left_join_known(rows_booked, keys.hint("merge"), "k")._jdf.queryExecution().optimizedPlan().toString()
    assert "isnotnull" in shuffled.split("Join")[1]


def test_only_later_arrivals_are_open(spark):
    features = frame(spark, "arrive_ts timestamp, label double", [(ts("2018-12-01 00:00"), None), (ts("2016-01-05 00:00"), None), (None, None), (ts("2018-12-09 00:00"), 1.0)])
    assert bookings.open_reservations(features).count() == 3
    assert bookings.open_reservations(features, "2018-12-01").count() == 2


def test_double_bookings_merge_into_periods(spark):
    hour = lambda h: ts("2017-03-01 00:00") + dt.timedelta(hours=h) if h is not None else None
    held = {
        7: [(1, 0, 10), (2, 8, 20), (3, 20, 30)],
        8: [(1, 0, 10), (1, 0, 10), (1, 5, 12)],  # one check-in, however often
        9: [(1, 0, 10), (2, 5, 15), (3, 10, 20), (4, 12, 13), (5, 30, 30), (6, 40, 35), (7, 50, None), (8, 60, 70), (9, 61, 62)],
    }
    rows = [(i, c, room, hour(a), hour(b), None) for room, all_held in held.items() for i, (c, a, b) in enumerate(all_held)]
    got = stays.double_booked_rooms(frame(spark, schemas.STAY, rows), frame(spark, schemas.ROOM_INFO, [(7, 1, 4, "701")])).collect()
    start = hour(0).replace(tzinfo=None)
    hours = {(r.roominfo_id, r.hotel_id, (r.conflict_start - start).total_seconds() / 3600, (r.conflict_end - start).total_seconds() / 3600, r.check_ins, r.most_at_once) for r in got}
    assert hours == {(7, 4, 8, 10, 2, 2), (9, None, 5, 15, 4, 3), (9, None, 61, 62, 2, 2)}


def test_complaint_terms_compare_bad_and_good_reviews(spark):
    said = [(1, 1, "Dirty, DIRTY bed"), (2, 2, "\uff24irty\uff01 quiet"), (3, 5, "quiet bed"), (4, 5, "quiet"), (5, 1, "")]
    rows = [(i % 2, i, 4, score, text) for i, score, text in said] + [(1, 1, 4, 1, "Dirty, DIRTY bed")]
    feed = frame(spark, "feed_partition int, feed_offset long, hotel_id int, sum_score int, comment string", rows)
    got = {r.term: (r.bad_reviews, r.good_reviews, round(r.bad_share, 3), r.good_share) for r in reviews.complaint_terms(feed).collect()}
    assert got == {"dirty": (2, 0, 0.667, 0.0)}
