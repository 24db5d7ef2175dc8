"""Tables kept up to date from one snapshot to the next."""

import datetime as dt
import random

import pytest

from roomledger.operators import refresh as rf
from roomledger.operators import stays
from roomledger.plans import refresh
from roomledger.sources import periods, schemas
from roomledger.sources import warehouse as wh

DAY = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)


def hotel(spark, rows):
    check_in = [(c, c, c % 3, None if c % 7 == 0 else bill) for c, bill in rows["check_in"].items()]
    return spark.createDataFrame(check_in, schemas.CHECK_IN), spark.createDataFrame(rows["stay"], schemas.STAY)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_refreshed_series_equals_a_new_one(spark):
    import decimal

    rng = random.Random(11)
    money = lambda: decimal.Decimal(rng.randrange(1000))
    stay = lambda i: (i, rng.randrange(60), rng.randrange(9), DAY + dt.timedelta(rng.randrange(300)), rng.choice([None, DAY + dt.timedelta(rng.randrange(300))]), money())
    rows = {"check_in": {c: money() for c in range(50)}, "stay": [stay(i) for i in range(150)]}
    rows["stay"] += rows["stay"][:5]  # imported twice
    wh_name = "refresh_probe"
    spark.sql(f"CREATE DATABASE {wh_name}")
    for step in range(4):
        check_in, stays_now = hotel(spark, rows)
        before = spark.table(f"{wh_name}.occupancy_series").collect() if step else []
        changes = refresh.refresh_occupancy(spark, wh_name, check_in, stays_now)
        series = spark.table(f"{wh_name}.occupancy_series")
        fresh = stays.occupancy_series(check_in, stays_now)
        assert same(series.select(*fresh.columns), fresh)
        old, new = ({(r.month, r.hotel_id, r.roominfo_id): (r.sum_money, r.sum_live_days, r.all_days, r.live_rate) for r in side} for side in (before, series.collect()))
        expected = {k: ("added" if k not in old else "changed" if k in new else "removed", new.get(k, (None,) * 4)) for k in {*old, *new} if old.get(k) != new.get(k)}
        assert {tuple(r)[:3]: (r.change, tuple(r)[4:]) for r in changes.collect()} == expected and expected
        assert refresh.refresh_occupancy(spark, wh_name, check_in, stays_now).isEmpty()
        rows["stay"] = rows["stay"][15:-8] + [stay(1000 * step + i) for i in range(20)] if step < 2 else []
        rows["check_in"][step] = money()
        rows["check_in"][60 + step] = money()


def test_only_months_and_rooms_of_changes_are_touched(spark):
    at = lambda month, day: dt.datetime(2017, month, day, tzinfo=dt.timezone.utc)
    check_in = spark.createDataFrame([(1, 1, 1, None), (2, 2, 1, None)], schemas.CHECK_IN)
    rows = [(1, 1, 10, at(3, 30), at(4, 2), None), (2, 2, 20, at(3, 1), at(3, 2), None), (3, 2, 21, at(6, 1), at(6, 2), None)]
    old = spark.createDataFrame(rows, schemas.STAY)
    later = spark.createDataFrame([(1, 1, 10, at(3, 30), at(5, 2), None), *rows[1:]], schemas.STAY)
    paid = spark.createDataFrame([(1, 1, 1, None), (2, 2, 2, None)], schemas.CHECK_IN)
    touched = lambda *tables: {(r.m0.month, r.roominfo_id) for r in rf.touched_months(*tables).collect()}
    assert touched(check_in, old, check_in, later) == {(3, 10), (4, 10), (5, 10)}
    assert touched(check_in, old, paid, old) == {(3, 20), (6, 21)}
    assert touched(check_in, old, check_in, old) == set()


def test_periods_give_back_every_snapshot(spark):
    rng, table = random.Random(2), "`default`.`periods_probe`"
    schema = "id long, note string, price decimal(12,2)"
    frame = lambda rows: spark.createDataFrame([(k, *v) for k, v in rows.items()], schema)
    rows, taken = {}, {}
    for month in ["201611", "201612", "201701", "201702", "201703"]:
        for k in rng.sample(range(30), 12):
            rows[k] = (rng.choice(["a", "b", None]), None)
        for k in rng.sample(sorted(rows), 4):
            del rows[k]
        if month == "201702":  # a wrong snapshot first, then the right one
            periods.take_snapshot(frame(dict(list(rows.items())[3:]) | {99: ("wrong", None)}), table, month)
        taken[month] = dict(rows)
        periods.take_snapshot(frame(rows), table, month)
    history = periods.periods(spark, table).collect()
    for month, held in taken.items():
        assert sorted(map(tuple, periods.valid_in(spark, table, month).collect())) == sorted((k, *v) for k, v in held.items())
    assert len({(r.id, r.valid_from) for r in history}) == len(history)
    runs = sorted((r.id, r.note or "", r.valid_from, r.valid_to) for r in history)
    assert not any(a[:2] == b[:2] and a[3] == b[2] for a, b in zip(runs, runs[1:]))  # no period is cut in two
    periods.take_snapshot(frame(rows), table, "201703")
    assert sorted(map(str, periods.periods(spark, table).collect())) == sorted(map(str, history))
    with pytest.raises(ValueError):
        periods.take_snapshot(frame(rows), table, "201701")
    periods.take_snapshot(frame(rows).limit(0), table, "201704")
    assert periods.valid_in(spark, table, "201704").isEmpty() and not periods.valid_in(spark, table, "201703").isEmpty()


def test_a_snapshot_writes_its_changes_alone(spark):
    table = "`default`.`periods_written`"
    frame = lambda *rows: spark.createDataFrame(rows, "id long, note string")
    files = lambda: set(spark.table(table).inputFiles())
    periods.take_snapshot(frame((1, "a"), (2, None)), table, "201701")
    first = files()
    periods.take_snapshot(frame((1, "a"), (2, None)), table, "201702")
    assert files() == first
    periods.take_snapshot(frame((1, "b"), (2, None)), table, "201703")
    assert files() > first and spark.table(table).where("month = '201703'").count() == 2
    periods.take_snapshot(frame((1, "a"), (2, None)), table, "201704")
    periods.take_snapshot(frame((1, "a"), (2, None)), table, "201705")
    got = sorted((r.id, r.valid_from, r.valid_to) for r in periods.periods(spark, table).collect())
    assert got == [(1, "201701", "201703"), (1, "201703", "201704"), (1, "201704", None), (2, "201701", None)]
