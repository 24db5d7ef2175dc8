"""Helpers shared by the tests: run reference SQL in DuckDB and compare
result sets as multisets of canonical rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("room_info", "guest", "booking", "booked_room", "check_in", "stay", "review_feed", "room_plan", "timed_review_feed")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _canon(v) -> str:
    if v is None or v is pd.NaT or v is pd.NA:
        return "NULL"
    if isinstance(v, float) and math.isnan(v):
        return "NULL"
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat(sep=" ")
    if isinstance(v, (bool,)):
        return str(v)
    if isinstance(v, (int, float, decimal.Decimal)) or hasattr(v, "dtype"):
        f = float(v)
        if f.is_integer() and abs(f) < 2**53:
            return str(int(f))
        return f"{f:.8g}"
    return str(v)


def canonical_rows(df: pd.DataFrame) -> Counter:
    rows = df.astype(object).itertuples(index=False, name=None)
    return Counter(tuple(_canon(v) for v in row) for row in rows)


def spark_frame(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns, dtype=object) if df.columns else pd.DataFrame()


def _is_fraction(v) -> bool:
    return isinstance(v, float) and not math.isnan(v) and not float(v).is_integer()


def _close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        fx = isinstance(x, (float, decimal.Decimal)) and _canon(x) != "NULL"
        fy = isinstance(y, (float, decimal.Decimal)) and _canon(y) != "NULL"
        if fx and fy:
            if not math.isclose(float(x), float(y), rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif _canon(x) != _canon(y):
            return False
    return True


def _loose_key(row: tuple) -> tuple:
    return tuple(f"{float(v):.5g}" if _is_fraction(v) else _canon(v) for v in row)


def diff(spark_df, expected: pd.DataFrame, limit: int = 5) -> str:
    """Empty string when equal, else a short description of the difference.

    Values compare exactly after canonical formatting, except doubles, which
    may differ in the last bits between engines (summation order) and are
    compared with a relative tolerance of 1e-7.
    """
    got = spark_frame(spark_df)
    if list(got.columns) != list(expected.columns):
        return f"columns differ: {list(got.columns)} vs {list(expected.columns)}"
    a, b = canonical_rows(got), canonical_rows(expected)
    if a == b:
        return ""
    rows_a = sorted(got.astype(object).itertuples(index=False, name=None), key=_loose_key)
    rows_b = sorted(expected.astype(object).itertuples(index=False, name=None), key=_loose_key)
    if len(rows_a) == len(rows_b) and all(_close(x, y) for x, y in zip(rows_a, rows_b)):
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"rows {sum(a.values())} vs {sum(b.values())}; only spark {only_a}; only duckdb {only_b}"
