"""Joining fact tables to dimension tables.

The room list (``room_info``) is the chain's fixed set of rooms: it does not
grow with bookings or stays.  A fact table meets it through a broadcast
join only after its row count has been measured below a limit; above the
limit the join falls back to a regular shuffle join.

Large dimensions (guests) are joined by :func:`skew_split_join`, which
sends the rows of heavy keys (agency accounts) through a broadcast of just
those keys' dimension rows and shuffles only the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 16 bytes per (id, attribute) row: one million rows stay well under
# the memory a broadcast may take on each executor.
BROADCAST_ROW_LIMIT = 1_000_000


def join_dimension(
    fact: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``fact`` to ``dimension``, broadcasting it if it is measured small.

    The dimension should already be projected to the join key and the
    columns needed.  Counting it is one scan of a small table.
    """
    if dimension.count() <= row_limit:
        dimension = F.broadcast(dimension)
    return fact.join(dimension, on, how)


def left_join_known(fact: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Left join on a key that many rows of ``fact`` lack.

    Rows without a key match nothing, so they skip the join; shuffled with the
    others they would all meet in one task.
    """
    joined = fact.where(F.col(key).isNotNull()).join(other, key, "left")
    return joined.unionByName(fact.where(F.col(key).isNull()), allowMissingColumns=True)


def skew_split_join(
    fact: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    heavy_share: float = 0.001,
) -> DataFrame:
    """Equi-join ``fact`` to a dimension that is unique on ``key``, splitting
    off heavy keys so no single task receives a hot key's rows.

    A key is heavy when it holds more than ``heavy_share`` of the fact rows,
    so there are at most ``1 / heavy_share`` heavy keys; they are found with
    a map-side-combined count compared with the fact's row count (a scalar
    subquery of the same plan, not a separate driver action).  Fact rows of heavy keys join a broadcast of
    those keys' dimension rows (at most ``1 / heavy_share`` rows, one per
    key); all other rows use a regular shuffle join.  ``how`` is ``inner``
    or ``left_semi``.  The result is the same multiset of rows as the plain
    join.
    """
    if how not in ("inner", "left_semi"):
        raise ValueError("how must be 'inner' or 'left_semi'")
    keyed = fact.where(F.col(key).isNotNull())
    limit = keyed.select(F.greatest(F.count(F.lit(1)) * F.lit(heavy_share), F.lit(1.0))).scalar()
    heavy_keys = (
        keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > limit).select(key)
    )
    heavy_dim = dimension.join(F.broadcast(heavy_keys), key, "left_semi")
    marked = keyed.join(F.broadcast(heavy_keys.withColumn("_heavy", F.lit(True))), key, "left")
    hot = marked.where(F.col("_heavy")).drop("_heavy").join(F.broadcast(heavy_dim), key, how)
    cold = marked.where(F.col("_heavy").isNull()).drop("_heavy").join(dimension, key, how)
    return hot.unionByName(cold)
