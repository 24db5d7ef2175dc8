"""The share of reservations that are still valid some days after booking."""

from datetime import datetime, timedelta, timezone

import pytest

from roomledger.operators import survival
from roomledger.plans import reports
from support import data_dir, diff, duck


def test_open_and_used_reservations_count_while_observed(spark):
    start = datetime(2017, 3, 1, tzinfo=timezone.utc)
    at = lambda days: None if days is None else start + timedelta(days=days)
    rows = [  # booked, valid, cancelled, stay
        (0, 0, 2.5, None),
        (0, 0, 5, None),
        (0, 1, None, 1),  # arrives on day 3
        (1, 1, None, None),  # open for the 9 days until the records end
        (10, 1, None, None),
        (0, 0, None, None),  # cancelled at an unknown time
        (None, 1, None, None),
    ]
    booked = spark.createDataFrame([(at(b), v, at(c), s, 7) for b, v, c, s in rows], "booktime timestamp, bookvalid_flag int, disable_time timestamp, checkin_room_id long, roominfo_id long")
    stay = spark.createDataFrame([(1, at(3)), (1, at(4))], "checkin_room_id long, checking_time timestamp")
    rooms = spark.createDataFrame([(7, 70)], "roominfo_id long, hotel_id long")
    got = survival.reservation_survival(booked, stay, rooms).orderBy("day").collect()
    assert [tuple(r)[:4] for r in got] == [(70, 2, 4, 1), (70, 5, 2, 1)]
    assert [r.still_valid for r in got] == pytest.approx([3 / 4, 3 / 8])
    assert survival.reservation_survival(booked.limit(0), stay, rooms).count() == 0
    last = survival.reservation_survival(booked.limit(1), stay, rooms).first()
    assert last.still_valid == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_equals_reference_sql(spark, tables):
    folder = data_dir(tables)
    assert diff(reports.reservation_survival(spark, folder), duck(survival.RESERVATION_SURVIVAL_SQL, folder)) == ""
