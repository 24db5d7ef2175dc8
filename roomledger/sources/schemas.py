"""Declared schemas of the operational tables and the review feed.

Jobs read with these schemas instead of inferring them, so a source that
drifts fails loudly at the scan and never silently changes a report.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


ROOM_INFO = _schema(
    ("roominfo_id", LongType()),
    ("room_type_id", IntegerType()),
    ("hotel_id", IntegerType()),
    ("room_no", StringType()),
)

GUEST = _schema(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("sex", StringType()),
    ("certificate_type", StringType()),
    ("certificate_no", StringType()),
    ("address", StringType()),
    ("phoneno", StringType()),
    ("note", StringType()),
    ("taobao_account", StringType()),
    ("hyunit", StringType()),
)

BOOKING = _schema(
    ("booking_id", LongType()),
    ("customer_id", LongType()),
    ("booking_time", TimestampType()),
    ("arrive_date", StringType()),
)

# Field order is the booked-room record's order; loaders match by position.
BOOKED_ROOM = _schema(
    ("bookedroom_id", LongType()),
    ("livetype", StringType()),
    ("room_money", MONEY),
    ("booktime", TimestampType()),
    ("bookvalid_flag", IntegerType()),
    ("paymoney", MONEY),
    ("disable_reason", StringType()),
    ("booking_id", LongType()),
    ("roominfo_id", LongType()),
    ("disable_staff_id", LongType()),
    ("disable_time", TimestampType()),
    ("checkin_room_id", LongType()),
)

CHECK_IN = _schema(
    ("check_in_id", LongType()),
    ("booking_id", LongType()),
    ("hotel_id", IntegerType()),
    ("sum_fee", MONEY),
)

STAY = _schema(
    ("checkin_room_id", LongType()),
    ("check_in_id", LongType()),
    ("roominfo_id", LongType()),
    ("checking_time", TimestampType()),
    ("true_chkout_time", TimestampType()),
    ("room_money", MONEY),
)

REVIEW_FEED = _schema(
    ("feed_offset", LongType()),
    ("feed_partition", IntegerType()),
    ("ingest_ts", TimestampType()),
    ("line", StringType()),
)

TIMED_REVIEW_FEED = _schema(
    ("message_id", LongType()),
    ("written_ts", TimestampType()),
    ("received_ts", TimestampType()),
    ("line", StringType()),
)

ROOM_PLAN = _schema(
    ("bookedroom_id", LongType()),
    ("planned_arrival", DateType()),
    ("planned_nights", IntegerType()),
)

OPERATIONAL = {
    "room_info": ROOM_INFO,
    "guest": GUEST,
    "booking": BOOKING,
    "booked_room": BOOKED_ROOM,
    "check_in": CHECK_IN,
    "stay": STAY,
}

ALL_SOURCES = {**OPERATIONAL, "review_feed": REVIEW_FEED, "timed_review_feed": TIMED_REVIEW_FEED, "room_plan": ROOM_PLAN}

# The month-partitioned history of booked rooms narrows money to double and
# times to dates; the guest history keeps the register's columns.
BOOKED_ROOM_HISTORY = _schema(
    ("bookedroom_id", LongType()),
    ("livetype", StringType()),
    ("room_money", DoubleType()),
    ("booktime", DateType()),
    ("bookvalid_flag", IntegerType()),
    ("paymoney", DoubleType()),
    ("disable_reason", StringType()),
    ("booking_id", LongType()),
    ("roominfo_id", LongType()),
    ("disable_staff_id", LongType()),
    ("disable_time", DateType()),
    ("checkin_room_id", LongType()),
)

GUEST_HISTORY = GUEST

# A parsed review, in wire order after the feed identity.
REVIEW = _schema(
    ("platform", StringType()),
    ("hotel_id", IntegerType()),
    ("comment", StringType()),
    ("sum_score", IntegerType()),
    ("clean_score", IntegerType()),
    ("service_score", IntegerType()),
    ("security_score", IntegerType()),
    ("style_score", IntegerType()),
)


def ddl(schema: StructType) -> str:
    """Column list for CREATE TABLE, e.g. ``a BIGINT, b STRING``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
