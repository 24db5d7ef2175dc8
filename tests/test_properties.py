"""Laws and brute-force checks for jobs whose result SQL cannot state exactly."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roomledger.operators import bookings, guests, reviews, rooms, stays
from roomledger.plans import reports
from roomledger.sources.operational import Sources
from support import data_dir


@pytest.fixture(scope="module")
def regular(spark):
    return Sources(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def odd(spark):
    return Sources(spark, data_dir("odd"))


def test_encode_then_parse_gives_back_the_fields(spark, odd):
    parsed = reviews.parse_reviews(odd.review_feed)
    clean = parsed.where(~F.col("platform").rlike("[|\r\n]") & ~F.col("comment").rlike("[|\r\n]"))
    encoded = reviews.encode_reviews(clean).withColumn("ingest_ts", F.lit(None).cast("timestamp"))
    again = reviews.parse_reviews(encoded.select("feed_offset", "feed_partition", "ingest_ts", "line"))
    cols = ["feed_partition", "feed_offset", *reviews.REVIEW_FIELDS]
    assert clean.select(cols).exceptAll(again.select(cols)).count() == 0
    assert again.select(cols).exceptAll(clean.select(cols)).count() == 0
    assert clean.count() > 0


def test_encoding_always_gives_eight_fields(spark, odd):
    lines = reviews.encode_reviews(reviews.parse_reviews(odd.review_feed))
    counts = lines.select(F.size(F.split("line", r"\|", -1)).alias("n")).distinct().collect()
    assert [r.n for r in counts] == [8]


def test_parse_and_rejects_cover_the_feed_once(spark, odd):
    feed = odd.review_feed
    assert reviews.parse_reviews(feed).count() + reviews.review_rejects(feed).count() == feed.count()


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_skew_split_join_equals_plain_join(spark, how):
    from roomledger.operators.dimensions import skew_split_join

    fact = spark.createDataFrame(
        [(i, 1 if i % 3 else (2 if i % 2 else None)) for i in range(300)] + [(900, 7), (901, 8)], "id int, k int"
    )
    dim = spark.createDataFrame([(1, "agency"), (2, "b"), (7, "c")], "k int, name string")
    right = dim if how == "inner" else dim.select("k")
    got = skew_split_join(fact, right, "k", how, heavy_share=0.2)
    want = fact.join(right, "k", how)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_room_type_rollup_adds_up_to_hotel_rollup(spark, regular):
    typed = rooms.room_type_lookup(
        rooms.room_report(regular.stay, regular.booked_room, regular.check_in, "201703"), regular.room_info
    )
    cols = ["booked_nights", "stayed_nights", "list_revenue", "actual_revenue"]
    summed = rooms.room_type_report(typed, "201703").groupBy("hotel_id").agg(*[F.sum(c).alias(c) for c in cols])
    hotel = rooms.hotel_report(typed, "201703").select("hotel_id", *cols)
    assert summed.select("hotel_id", *cols).exceptAll(hotel).count() == 0
    assert hotel.count() > 0


def test_strict_live_days_sum_to_nights(spark, regular):
    stay = regular.stay.where(F.to_date("true_chkout_time") > F.to_date("checking_time"))
    check_in = regular.check_in
    total = stays.occupancy_series(check_in, stay, strict=True).agg(F.sum("sum_live_days")).first()[0]
    joined = stays.checkin_stays(check_in, stay)
    nights = joined.agg(F.sum(F.datediff(F.to_date("true_chkout_time"), F.to_date("checking_time")))).first()[0]
    assert total == nights


def _brute_force_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(list)
    for cid, cert, phone in rows:
        parent[cid] = cid
        if cert:
            owners["C" + cert].append(cid)
        if phone:
            owners["P" + phone].append(cid)
    for ids in owners.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for cid in parent:
        members[find(cid)].append(cid)
    out = {}
    for ids in members.values():
        for cid in ids:
            out[cid] = (min(ids), len(ids))
    return out


def test_guest_clusters_match_union_find(spark, odd):
    guest = odd.guest
    normalized = guest.select(
        "customer_id",
        guests.normalized_certificate(F.col("certificate_no")).alias("c"),
        guests.normalized_phone(F.col("phoneno")).alias("p"),
    ).collect()
    want = _brute_force_clusters([(r.customer_id, r.c, r.p) for r in normalized])
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in guests.guest_clusters(guest).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_phone_and_certificate_normalisation(spark):
    # Made-up contact values for the test.
    df = spark.createDataFrame(
        [("+86 138-0013-8000", " ab12 34x "), ("13800138000", "AB1234X"), ("86-10-1234", ""), (None, None)],
        "phoneno string, certificate_no string",
    )
    rows = df.select(
        guests.normalized_phone(F.col("phoneno")).alias("p"), guests.normalized_certificate(F.col("certificate_no")).alias("c")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("13800138000", "AB1234X"),
        ("13800138000", "AB1234X"),
        ("86101234", ""),
        (None, None),
    ]


def test_approx_guests_within_five_percent(spark, regular):
    exact = {(r.month, r.hotel_id): r.guests for r in reports.guest_summary_by_month(spark, data_dir("sf0.01")).collect()}
    approx = {
        (r.month, r.hotel_id): r.approx_guests for r in reports.approx_guests_by_hotel_month(spark, data_dir("sf0.01")).collect()
    }
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quarterly_guests_merge_monthly_sketches(spark, regular):
    stays_df = guests.guest_stays(regular.guest, regular.booking, regular.check_in, regular.stay)
    quarter = F.concat(
        F.date_format("checking_time", "yyyy"), F.lit("Q"), F.quarter("checking_time").cast("string")
    )
    exact = {
        (r.q, r.hotel_id): r.n
        for r in stays_df.where(F.col("checking_time").isNotNull())
        .groupBy(quarter.alias("q"), "hotel_id")
        .agg(F.countDistinct("customer_id").alias("n"))
        .collect()
    }
    approx = {
        (r.quarter, r.hotel_id): r.approx_guests
        for r in guests.approx_guests_by_hotel_quarter(guests.guest_sketches(stays_df)).collect()
    }
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_fee_quantiles_are_fees_near_the_exact_rank(spark, odd):
    fees = defaultdict(list)
    for r in odd.check_in.where(F.col("sum_fee").isNotNull()).collect():
        fees[r.hotel_id].append(r.sum_fee)
    out = bookings.fee_quantiles(odd.check_in).collect()
    assert {r.hotel_id for r in out} == set(fees)
    for r in out:
        values = sorted(fees[r.hotel_id])
        n = len(values)
        assert r.fees == n
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            exact_pos = math.ceil(p * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, "quantile must be one of the fees"
            assert min(abs(pos - exact_pos) for pos in positions) <= 0.01 * n + 1e-9


def test_cancellation_model_beats_base_rate_on_held_out_rows(spark, regular):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    features = bookings.cancellation_features(regular.booked_room, regular.booking, regular.room_info)
    labelled = features.where(F.col("label").isNotNull())
    held_out = F.pmod(F.xxhash64("bookedroom_id"), F.lit(5)) == 0
    model = bookings.cancellation_pipeline().fit(labelled.where(~held_out))
    scored = model.transform(labelled.where(held_out))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    assert auc > 0.6
    open_scores = bookings.score_open_reservations(model, features).collect()
    assert open_scores and all(0.0 <= r.cancel_probability <= 1.0 for r in open_scores)
