"""Rule checks on the operational tables before reporting.

Each rule selects the offending rows of one source table; the offending
rows are written with their rule to a quarantine table per source, and a
count per (table, rule) is returned, every rule present even at zero.  The
sources themselves pass on unchanged: reports decide what to do with
flagged rows.

Each table is read once for its row rules.  Reference checks are left joins
against the referenced table's keys: the small room list is
broadcast after a size check, growing tables are shuffle joins.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators.calendar_jobs import parse_date_text
from roomledger.operators.dimensions import join_dimension, left_join_known

RULES = (
    ("stay", "duplicate_row"),
    ("stay", "missing_check_in"),
    ("stay", "unknown_room"),
    ("stay", "reversed_times"),
    ("stay", "open_stay"),
    ("check_in", "unknown_booking"),
    ("check_in", "negative_fee"),
    ("booking", "unknown_guest"),
    ("booking", "bad_arrive_date"),
    ("booked_room", "unknown_room"),
    ("booked_room", "unknown_stay"),
)


def _extra_copies(df: DataFrame) -> DataFrame:
    """For each group of identical rows, all copies beyond the first."""
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return counted.select(*cols, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy")).drop("_copy")


def _known(df: DataFrame, reference: DataFrame, key: str, flag: str, small: bool = False, unique: bool = True) -> DataFrame:
    """``df`` with ``flag`` true where ``key`` exists in ``reference``.

    A left join against the reference's keys keeps every row once; keys that
    are not unique there are made distinct first.  The small room list is
    broadcast after a size check.
    """
    keys = reference.select(key).where(F.col(key).isNotNull())
    keys = (keys if unique else keys.distinct()).withColumn(flag, F.lit(True))
    if small:
        return join_dimension(df, keys, key, "left")
    return left_join_known(df, keys, key)


def _flag_rules(df: DataFrame, columns: list[str], checks: list[tuple[str, F.Column]]) -> DataFrame:
    """One output row per (source row, broken rule), from one pass over ``df``."""
    broken = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks]), lambda r: r.isNotNull())
    return df.select(*columns, F.explode(broken).alias("rule"))


def violations(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Offending rows per source table, each with a ``rule`` column.

    Each table is read once for its row rules; reference checks are left
    joins against the referenced keys, so a row breaking several rules
    appears once per rule.  Duplicate stay rows come from their own
    aggregation.
    """
    stay, check_in, booking = t["stay"], t["check_in"], t["booking"]
    booked_room, room_info, guest = t["booked_room"], t["room_info"], t["guest"]
    cin, cout = F.col("checking_time"), F.col("true_chkout_time")

    stay_checked = _known(_known(stay, check_in, "check_in_id", "_has_check_in"), room_info, "roominfo_id", "_has_room", True)
    stay_rows = _flag_rules(
        stay_checked,
        stay.columns,
        [
            ("missing_check_in", F.col("_has_check_in").isNull()),
            ("unknown_room", F.col("_has_room").isNull()),
            ("reversed_times", cout < cin),
            ("open_stay", cout.isNull()),
        ],
    ).unionByName(_extra_copies(stay).withColumn("rule", F.lit("duplicate_row")))

    check_in_rows = _flag_rules(
        _known(check_in, booking, "booking_id", "_has_booking"),
        check_in.columns,
        [
            ("unknown_booking", F.col("booking_id").isNotNull() & F.col("_has_booking").isNull()),
            ("negative_fee", F.col("sum_fee") < 0),
        ],
    )
    booking_rows = _flag_rules(
        _known(booking, guest, "customer_id", "_has_guest"),
        booking.columns,
        [
            ("unknown_guest", F.col("customer_id").isNotNull() & F.col("_has_guest").isNull()),
            ("bad_arrive_date", F.col("arrive_date").isNotNull() & parse_date_text(F.col("arrive_date")).isNull()),
        ],
    )
    booked_checked = _known(
        _known(booked_room, room_info, "roominfo_id", "_has_room", True), stay, "checkin_room_id", "_has_stay", unique=False
    )
    booked_rows = _flag_rules(
        booked_checked,
        booked_room.columns,
        [
            ("unknown_room", F.col("roominfo_id").isNotNull() & F.col("_has_room").isNull()),
            ("unknown_stay", F.col("checkin_room_id").isNotNull() & F.col("_has_stay").isNull()),
        ],
    )
    return {"stay": stay_rows, "check_in": check_in_rows, "booking": booking_rows, "booked_room": booked_rows}


def rule_list(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(RULES), "table_name string, rule string")


def quarantine(spark: SparkSession, t: Mapping[str, DataFrame], database: str) -> DataFrame:
    """Write offending rows to ``<database>.quarantine_<table>`` and return the
    violation count of every rule (0 when none)."""
    counts = []
    for name, rows in violations(t).items():
        table = f"`{database}`.`quarantine_{name}`"
        rows.write.mode("overwrite").format("parquet").partitionBy("rule").saveAsTable(table)
        counts.append(
            spark.table(table).groupBy("rule").agg(F.count(F.lit(1)).alias("violations")).withColumn(
                "table_name", F.lit(name)
            )
        )
    found = reduce(DataFrame.unionByName, counts)
    return (
        rule_list(spark)
        .join(found, ["table_name", "rule"], "left")
        .select("table_name", "rule", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
    )


def validate(
    spark: SparkSession, t: Mapping[str, DataFrame], database: str
) -> tuple[Mapping[str, DataFrame], DataFrame]:
    """Quarantine offending rows and count violations; the sources are
    passed on unchanged for the reports, beside the counts."""
    return t, quarantine(spark, t, database)


OPS_VALIDATION_SQL = r"""
WITH c AS (
  SELECT 'stay' AS table_name, 'duplicate_row' AS rule,
         (SELECT COUNT(*) FROM stay) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stay)) AS violations
  UNION ALL SELECT 'stay', 'missing_check_in', COUNT(*) FROM stay s
    WHERE NOT EXISTS (SELECT 1 FROM check_in c WHERE c.check_in_id = s.check_in_id)
  UNION ALL SELECT 'stay', 'unknown_room', COUNT(*) FROM stay s
    WHERE NOT EXISTS (SELECT 1 FROM room_info r WHERE r.roominfo_id = s.roominfo_id)
  UNION ALL SELECT 'stay', 'reversed_times', COUNT(*) FROM stay WHERE true_chkout_time < checking_time
  UNION ALL SELECT 'stay', 'open_stay', COUNT(*) FROM stay WHERE true_chkout_time IS NULL
  UNION ALL SELECT 'check_in', 'unknown_booking', COUNT(*) FROM check_in c
    WHERE c.booking_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM booking b WHERE b.booking_id = c.booking_id)
  UNION ALL SELECT 'check_in', 'negative_fee', COUNT(*) FROM check_in WHERE sum_fee < 0
  UNION ALL SELECT 'booking', 'unknown_guest', COUNT(*) FROM booking b
    WHERE b.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM guest g WHERE g.customer_id = b.customer_id)
  UNION ALL SELECT 'booking', 'bad_arrive_date', COUNT(*) FROM booking
    WHERE arrive_date IS NOT NULL
      AND (NOT regexp_full_match(arrive_date, '[0-9]{8}') OR try_strptime(arrive_date, '%Y%m%d') IS NULL)
  UNION ALL SELECT 'booked_room', 'unknown_room', COUNT(*) FROM booked_room br
    WHERE br.roominfo_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM room_info r WHERE r.roominfo_id = br.roominfo_id)
  UNION ALL SELECT 'booked_room', 'unknown_stay', COUNT(*) FROM booked_room br
    WHERE br.checkin_room_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM stay s WHERE s.checkin_room_id = br.checkin_room_id)
)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM c
"""
