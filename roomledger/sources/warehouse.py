"""The warehouse: catalog tables the reports read by database and name.

* ``attach_sources`` registers exported operational files as external
  catalog tables (no copy), so jobs read them by database and table name.
* ``snapshot_refresh`` recopies the six operational tables, each replaced
  whole, into warehouse tables of the same names.
* ``create_history_tables`` / ``monthly_load`` keep month-partitioned
  histories of booked rooms and guests.
* ``materialize_report`` saves a report unless its table already exists.
* ``wide_column_export`` turns booked rooms into cells for a wide-column store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

from roomledger.sources import schemas
from roomledger.sources.operational import table_path

SNAPSHOT_ORDER = ("booked_room", "booking", "guest", "check_in", "stay", "room_info")

# Warehouse copies of the two largest tables share one bucketing on the key
# every stay report joins them on, so those joins need no shuffle.
CO_LOCATED = {"check_in": "check_in_id", "stay": "check_in_id"}
BUCKET_ROWS = 2_000_000


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def attach_sources(
    spark: SparkSession,
    data_dir: str,
    database: str,
    names: Iterable[str] = tuple(schemas.ALL_SOURCES),
    fmt: str = "parquet",
) -> str:
    """Register exported tables as external catalog tables with their declared
    schemas; returns the database name."""
    for name in names:
        spark.catalog.createTable(
            f"{database}.{name}",
            path=table_path(data_dir, name, f".{fmt}"),
            source=fmt,
            schema=schemas.ALL_SOURCES[name],
        )
    return database


def warehouse_scan(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a warehouse table by database and table name, stored rows as they are."""
    return spark.table(qualified(database, table))


def snapshot_refresh(
    spark: SparkSession,
    read_source: Callable[[str], DataFrame],
    database: str,
    tables: Iterable[str] = SNAPSHOT_ORDER,
    num_buckets: int | None = None,
) -> DataFrame:
    """Recopy operational tables into the warehouse, each replaced whole.

    ``read_source(name)`` returns the source table (JDBC or files) with its
    declared schema.  Rerunning leaves the same contents, never doubled.
    ``check_in`` and ``stay`` are stored bucketed and sorted on
    ``check_in_id`` with the same bucket count, so reports that join them read
    co-located buckets instead of shuffling both tables.  There is a bucket for
    every :data:`BUCKET_ROWS` rows of the larger one unless ``num_buckets`` is
    given, and a file for each bucket.  Returns one row per table with the row
    count the warehouse now holds.
    """
    tables = tuple(tables)
    bucketed = [read_source(name).count() for name in tables if name in CO_LOCATED]
    buckets = num_buckets or max(1, ceil(max(bucketed, default=0) / BUCKET_ROWS))
    counts = []
    for name in tables:
        target, source = qualified(database, name), read_source(name)
        if name in CO_LOCATED:
            # dealt like the buckets, so each task writes whole ones
            source = source.repartition(buckets, CO_LOCATED[name])
        writer = source.write.mode("overwrite").format("parquet")
        if name in CO_LOCATED:
            writer = writer.bucketBy(buckets, CO_LOCATED[name]).sortBy(CO_LOCATED[name])
        writer.saveAsTable(target)
        counts.append(
            spark.table(target).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, counts)


def create_history_tables(spark: SparkSession, database: str) -> None:
    """Month-partitioned histories of booked rooms and guests, if absent."""
    for table, schema in (
        ("booked_room_history", schemas.BOOKED_ROOM_HISTORY),
        ("guest_history", schemas.GUEST_HISTORY),
    ):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified(database, table)} ({schemas.ddl(schema)}, `month` STRING) "
            "USING parquet PARTITIONED BY (`month`)"
        )


def check_month(month: str) -> str:
    if len(month) != 6 or not month.isdigit():
        raise ValueError(f"month must be yyyyMM, got {month!r}")
    return month


def _to_target(col: F.Column, target) -> F.Column:
    if isinstance(target, DateType):
        return F.to_date(col)
    return col.cast(target)


def monthly_load(
    spark: SparkSession, source: DataFrame, database: str, table: str, month: str, overwrite: bool = False
) -> DataFrame:
    """Load the whole ``source`` table as partition ``month`` of a history table.

    Columns are matched by position in the source order and converted to
    the history's types (money to double, times to their UTC date).  By
    default the rows are appended, so a rerun duplicates them;
    ``overwrite=True`` replaces that one partition and leaves the others.
    Returns the partition as stored.
    """
    month = check_month(month)
    target = qualified(database, table)
    fields = [f for f in spark.table(target).schema.fields if f.name != "month"]
    if len(source.columns) != len(fields):
        raise ValueError(f"{table} takes {len(fields)} columns, source has {len(source.columns)}")
    conformed = source.select(
        *[_to_target(F.col(src), f.dataType).alias(f.name) for src, f in zip(source.columns, fields)]
    )
    view = f"monthly_load_{uuid.uuid4().hex}"
    conformed.createOrReplaceTempView(view)
    try:
        verb = "OVERWRITE" if overwrite else "INTO"
        spark.sql(f"INSERT {verb} TABLE {target} PARTITION (`month` = '{month}') SELECT * FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)
    return spark.table(target).where(F.col("month") == month)


def replace_month(report: DataFrame, database: str, table: str, month: str) -> None:
    """Save a month's report as partition ``month`` of a table, replacing what
    the partition held; other months stay.  The table is created if absent."""
    spark, target, month = report.sparkSession, qualified(database, table), check_month(month)
    report = report.drop("month")
    columns = schemas.ddl(report.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {target} ({columns}, `month` STRING) USING parquet PARTITIONED BY (`month`)")
    view = f"report_{uuid.uuid4().hex}"
    report.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {target} PARTITION (`month` = '{month}') SELECT * FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions present in ``df``: dynamic partition
    overwrite, set on the session for this insert and then restored."""
    key = "spark.sql.sources.partitionOverwriteMode"
    conf = df.sparkSession.conf
    previous = conf.get(key, None)
    conf.set(key, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        if previous is None:
            conf.unset(key)
        else:
            conf.set(key, previous)


def replace_partitions(df: DataFrame, table: str, column: str, values: Iterable[str]) -> None:
    """Make ``df`` what the table holds for these values of its partition column.

    ``df`` may read the table.  Values without any row lose their partition.
    """
    df = df.select(*df.sparkSession.table(table).columns).checkpoint()
    filled = {r[0] for r in df.select(column).distinct().collect()}
    if filled:
        overwrite_partitions(df.hint("rebalance", column), table)
    drop_partitions(df.sparkSession, table, [{column: v} for v in values if v not in filled])
    df.sparkSession.catalog.refreshTable(table)


def partitions(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """The partitions of a table, each as its columns and their values."""
    rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return [dict(part.split("=", 1) for part in r["partition"].split("/")) for r in rows]


def drop_partitions(spark: SparkSession, table: str, old: Iterable[dict[str, str]]) -> None:
    """Delete partitions, given as :func:`partitions` returns them."""
    named = ", ".join("PARTITION (" + ", ".join(f"`{k}` = '{v}'" for k, v in p.items()) + ")" for p in old)
    if named:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {named}")


def materialize_report(report: DataFrame, table: str, mode: str = "ignore") -> None:
    """Save a report as a catalog table.

    ``ignore`` (default) creates the table only if it does not exist, so an
    existing table keeps its rows; ``overwrite`` replaces it.
    """
    if mode not in ("ignore", "overwrite"):
        raise ValueError("mode must be 'ignore' or 'overwrite'")
    report.write.mode(mode).format("parquet").saveAsTable(table)


def conform_booked_rooms(df: DataFrame) -> DataFrame:
    """Project booked rooms by column name onto the booked-room record's
    twelve typed fields, in record order; extra columns are dropped."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.BOOKED_ROOM.fields])


def _cell_text(col: F.Column, kind) -> F.Column:
    """Readable text of a value: numbers in plain decimal (money keeps its two
    decimals), times as ``yyyy-MM-dd HH:mm:ss`` plus any non-zero fraction."""
    if isinstance(kind, TimestampType):
        micros = F.pmod(F.unix_micros(col), F.lit(1_000_000))
        fraction = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
        return F.concat(
            F.date_format(col, "yyyy-MM-dd HH:mm:ss"), F.when(micros != 0, F.concat(F.lit("."), fraction)).otherwise("")
        )
    return col.cast("string")


def wide_column_export(booked_room: DataFrame, family: str = "i") -> DataFrame:
    """One cell per non-NULL value of each booked room's eleven non-key columns.

    ``row_key`` is the booked-room id in decimal digits; ``value`` is the
    readable text (money with two decimals, UTC times as
    ``yyyy-MM-dd HH:mm:ss[.fraction]``).  NULL values give no cell.
    """
    key = schemas.BOOKED_ROOM.fields[0].name
    values = [f for f in schemas.BOOKED_ROOM.fields if f.name != key]
    texts = booked_room.select(
        F.col(key).cast("string").alias("row_key"), *[_cell_text(F.col(f.name), f.dataType).alias(f.name) for f in values]
    )
    cells = texts.unpivot("row_key", [f.name for f in values], "qualifier", "value")
    return cells.where(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value"
    )


def write_cells(cells: DataFrame, path: str, num_partitions: int | None = None) -> None:
    """Write the cell table range-partitioned and sorted by row key, the
    layout a bulk load into a key-ordered store expects."""
    n = num_partitions or cells.sparkSession.sparkContext.defaultParallelism
    (
        cells.repartitionByRange(n, "row_key")
        .sortWithinPartitions("row_key", "qualifier")
        .write.mode("errorifexists")
        .parquet(path)
    )


# DuckDB reference SQL for the warehouse jobs over the operational tables.
CHECK_IN_SCAN_SQL = "SELECT * FROM check_in"

SNAPSHOT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in SNAPSHOT_ORDER
)

BOOKED_ROOM_HISTORY_PARTITION_SQL = """
SELECT bookedroom_id, livetype, CAST(room_money AS DOUBLE) AS room_money,
       CAST(timezone('UTC', booktime) AS DATE) AS booktime, bookvalid_flag, CAST(paymoney AS DOUBLE) AS paymoney,
       disable_reason, booking_id, roominfo_id, disable_staff_id, CAST(timezone('UTC', disable_time) AS DATE) AS disable_time,
       checkin_room_id, '201703' AS month
FROM booked_room
"""

GUEST_HISTORY_PARTITION_SQL = "SELECT *, '201703' AS month FROM guest"

def _cell_sql(column: str, kind) -> str:
    if isinstance(kind, TimestampType):
        micros = f"(epoch_us({column}) % 1000000)"
        return (
            f"strftime(timezone('UTC', {column}), '%Y-%m-%d %H:%M:%S') || "
            f"CASE WHEN {micros} <> 0 THEN '.' || rtrim(lpad(CAST({micros} AS VARCHAR), 6, '0'), '0') ELSE '' END"
        )
    return f"CAST({column} AS VARCHAR)"


WIDE_COLUMN_CELLS_SQL = (
    "WITH t AS (SELECT CAST(bookedroom_id AS VARCHAR) AS row_key, "
    + ", ".join(f"{_cell_sql(f.name, f.dataType)} AS {f.name}" for f in schemas.BOOKED_ROOM.fields[1:])
    + " FROM booked_room) "
    + "SELECT row_key, 'i' AS family, qualifier, value FROM t UNPIVOT (value FOR qualifier IN ("
    + ", ".join(f.name for f in schemas.BOOKED_ROOM.fields[1:])
    + "))"
)
