"""Guest scores, erasure of personal data and overbooking limits."""

import datetime as dt
import itertools
import math
import uuid
from collections import defaultdict

import numpy as np
import pytest

from roomledger.operators import guests, overbooking
from roomledger.plans import refresh, reports
from roomledger.sources.operational import Sources
from support import data_dir

UTC = dt.timezone.utc


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_scores_equal_plain_ranks(spark, tables):
    folder = data_dir(tables)
    t = Sources(spark, folder)
    cluster = {r.customer_id: r.cluster_id for r in guests.guest_clusters(t.guest).collect()}
    visits = defaultdict(dict)
    for r in guests.guest_stays(t.guest, t.booking, t.check_in, t.stay).where("checking_time is not null").collect():
        last, _ = visits[cluster[r.customer_id]].get(r.check_in_id, (r.checking_time, None))
        visits[cluster[r.customer_id]][r.check_in_id] = (max(last, r.checking_time), r.sum_fee or 0)
    persons = {c: (max(t for t, _ in v.values()), len(v), sum(f for _, f in v.values())) for c, v in visits.items()}
    columns = [sorted(p[i] for p in persons.values()) for i in range(3)]
    score = lambda i, x: 1 + 5 * int(np.searchsorted(np.array(columns[i], dtype=object), x)) // len(persons)
    got = {r.cluster_id: r for r in reports.guest_value(spark, folder).collect()}
    assert got.keys() == persons.keys() and got
    for c, p in persons.items():
        r = got[c]
        assert (r.last_arrival, r.check_ins, r.spend) == p and r.customer_ids == sum(x == c for x in cluster.values())
        assert (r.recency, r.frequency, r.value) == tuple(score(i, p[i]) for i in range(3))


def test_erasure_keeps_reports_and_reaches_every_month(spark):
    folder, db = data_dir("sf0.001"), f"erasure_{uuid.uuid4().hex[:8]}"
    t = Sources(spark, folder)
    spark.sql(f"CREATE DATABASE {db}")
    refresh.wh.snapshot_refresh(spark, lambda name: getattr(t, name), db, ("guest",))
    refresh.wh.create_history_tables(spark, db)
    for month in ("201701", "201702"):
        refresh.wh.monthly_load(spark, t.guest, db, "guest_history", month)
    totals = lambda guest: guests.hotel_guest_summary(guests.guest_stays(guest, t.booking, t.check_in, t.stay)).orderBy("hotel_id").collect()
    before = totals(t.guest)
    register = refresh.guest_erasure(spark, folder, "2018-06-01", database=db)
    assert totals(register) == before
    erased = {r.customer_id for r in register.where("customer_name is null and address is null and phoneno is null and sex is null").collect()}
    assert 0 < len(erased) < register.count()
    history = spark.table(f"{db}.guest_history")
    for month in ("201701", "201702"):
        rows = history.where(f"month = {month}").drop("month")
        assert rows.exceptAll(register).isEmpty() and rows.count() == register.count()
    files = sorted(history.inputFiles())
    first = sorted(map(str, register.collect()))
    assert sorted(map(str, refresh.guest_erasure(spark, folder, "2018-06-01", database=db).collect())) == first
    assert sorted(spark.table(f"{db}.guest_history").inputFiles()) == files


def test_distribution_equals_all_outcomes():
    chances, rooms = [0.3, 1.0, 0.85, 0.0], [2, 1, 3, 1]
    each = [c for c, n in zip(chances, rooms) for _ in range(n)]
    expected = np.zeros(len(each) + 1)
    for used in itertools.product([0, 1], repeat=len(each)):
        expected[sum(used)] += math.prod(c if u else 1 - c for u, c in zip(used, each))
    assert np.allclose(overbooking.used_distribution(chances, rooms), expected)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_limits_equal_a_plain_count(spark, tables):
    folder, first = data_dir(tables), dt.date(2018, 6, 1)
    t = Sources(spark, folder)
    midnight = lambda day: dt.datetime.combine(day, dt.time()).replace(tzinfo=None)
    plans = {r.bookedroom_id: r for r in t.room_plan.collect()}
    hotel = {r.roominfo_id: r.hotel_id for r in t.room_info.collect()}
    booked = [(b, plans[b.bookedroom_id]) for b in t.booked_room.collect() if b.bookedroom_id in plans]
    held = lambda b, at: b.booktime < at and (b.bookvalid_flag != 0 or (b.disable_time is not None and b.disable_time >= at))
    share = []
    for lead in range(14):
        past = [b for b, p in booked if p.planned_arrival and 0 < (first - p.planned_arrival).days <= 365 and held(b, midnight(p.planned_arrival - dt.timedelta(lead)))]
        share.append(sum(b.checkin_room_id is not None for b in past) / len(past) if past else 1.0)
    nights = defaultdict(list)
    for b, p in booked:
        if p.planned_arrival and p.planned_nights and b.roominfo_id in hotel and held(b, midnight(first)):
            lead = (p.planned_arrival - first).days
            for k in range(p.planned_nights):
                if 0 <= lead + k < 14:
                    nights[hotel[b.roominfo_id], first + dt.timedelta(lead + k)].append(share[lead] if lead >= 0 else float(b.checkin_room_id is not None))
    got = reports.overbooking_limits(spark, folder).collect()
    assert len(got) == 14 * len(set(hotel.values())) and any(r.reserved for r in got)
    for r in got:
        chances = nights[r.hotel_id, r.night]
        below = np.cumsum(overbooking.used_distribution(chances, [1] * len(chances)))
        assert r.reserved == len(chances) and math.isclose(r.expected_used, sum(chances), abs_tol=1e-9)
        assert r.used_99 == int(np.argmax(below >= 0.99 - 1e-12)) and r.rooms_left == r.rooms - r.used_99 == list(hotel.values()).count(r.hotel_id) - r.used_99
