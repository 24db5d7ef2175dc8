"""Reading the operational tables.

In production the tables live in a relational database and are read over
JDBC; the same jobs run on file exports (Parquet by default).  Either way
the reader applies the declared schema from :mod:`roomledger.sources.schemas`.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomledger.sources import schemas


#: Session settings with this prefix are the properties of database connections.
JDBC_SETTINGS = "spark.roomledger.jdbc."
#: A database table is read in one query for so many keys, unless told otherwise.
SLICE_KEYS = 1_000_000


def table_path(data_dir: str, name: str, suffix: str = ".parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}{suffix}"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read one exported table whole with its declared schema.

    Nothing is trimmed, cast or de-duplicated; a missing column is an
    error at read time rather than a NULL column.

    ``data_dir`` may be a JDBC URL instead of a folder; the table is then read
    from that database in slices, with the connection properties of the
    session's ``spark.roomledger.jdbc.*`` settings.
    """
    declared = schema or schemas.ALL_SOURCES[name]
    if data_dir.startswith("jdbc:"):
        settings = {k.removeprefix(JDBC_SETTINGS): v for k, v in spark.conf.getAll.items() if k.startswith(JDBC_SETTINGS)}
        return read_jdbc_table(spark, data_dir, name, settings, declared, int(settings.pop("slices", 0)))
    df = spark.read.format(fmt).schema(declared).load(table_path(data_dir, name, f".{fmt}"))
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, properties: Mapping[str, str], schema: StructType, num_slices: int = 0
) -> DataFrame:
    """Read a database table whole over JDBC, conformed to the declared schema.

    The table is read in ``num_slices`` queries, each in its own task, split
    evenly between the smallest and largest value of its first column; without a
    number there is one for every :data:`SLICE_KEYS` between them.
    """
    key, options = schema.fields[0].name, dict(properties)
    ends = spark.read.jdbc(url, f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}) ends", properties=options).first()
    low, high = (int(v or 0) for v in ends)
    num_slices = num_slices or ceil((high - low + 1) / SLICE_KEYS)
    df = spark.read.jdbc(url, table, predicates=slice_predicates(key, low, high + 1, num_slices, quote=""), properties=options)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def slice_predicates(column: str, lower: int, upper: int, num_slices: int, quote: str = "`") -> list[str]:
    """WHERE clauses that split a table on a numeric column into slices.

    The bounds only set the stride: the first slice also takes every value
    below it and NULL, the last every value above it, so together the
    slices cover each row exactly once whatever the bounds.
    """
    if num_slices < 1:
        raise ValueError("num_slices must be at least 1")
    n = min(num_slices, upper - lower)
    if n <= 1:
        return ["1 = 1"]
    stride = (upper - lower) // n or 1
    cuts = [lower + stride * i for i in range(1, n)]
    col = f"{quote}{column}{quote}"
    preds = [f"{col} < {cuts[0]} OR {col} IS NULL"]
    preds += [f"{col} >= {a} AND {col} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{col} >= {cuts[-1]}")
    return preds


def partitioned_scan(
    spark: SparkSession,
    source: str,
    name: str,
    column: str,
    lower: int,
    upper: int,
    num_slices: int,
    fmt: str = "parquet",
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a large table in parallel slices split on a numeric column.

    For ``fmt="jdbc"`` (``source`` is the JDBC URL) each slice becomes one
    database query running in its own task.  File exports (``source`` is the
    folder) are read once, as Spark splits files by itself.  The rows returned
    are the same multiset as a whole-table read.
    """
    schema = schemas.ALL_SOURCES[name]
    if fmt == "jdbc":
        preds = slice_predicates(column, lower, upper, num_slices, quote="")
        df = spark.read.jdbc(source, name, predicates=preds, properties=dict(properties or {}))
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return read_table(spark, source, name, fmt=fmt, schema=schema)


class Sources:
    """Lazy access to the operational tables, with their declared schemas.

    ``fmt`` is a file format (``location`` is the export folder holding
    ``<table>.<fmt>``) or ``"jdbc"`` (``location`` is the database URL and
    ``properties`` the connection properties; ``schema_prefix`` names the
    database schema, e.g. ``"wsc."``).
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        fmt: str = "parquet",
        properties: Mapping[str, str] | None = None,
        schema_prefix: str = "",
    ):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self.properties = dict(properties or {})
        self.schema_prefix = schema_prefix

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.ALL_SOURCES:
            raise AttributeError(name)
        if self.fmt == "jdbc":
            return read_jdbc_table(
                self.spark, self.location, self.schema_prefix + name, self.properties, schemas.ALL_SOURCES[name]
            )
        return read_table(self.spark, self.location, name, fmt=self.fmt)


# DuckDB reference SQL: whole-table reads return the stored rows unchanged.
STAY_SCAN_SQL = "SELECT * FROM stay"
BOOKED_ROOM_SCAN_SQL = "SELECT * FROM booked_room"
