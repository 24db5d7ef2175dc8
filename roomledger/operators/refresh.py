"""Bring the occupancy series up to date from the changes between two snapshots.

A changed stay touches the months that it spans in its room, and a changed check-in
those of all its stays.  Only these months of these rooms are computed anew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions import calendar as cal
from roomledger.operators import stays as st

SERIES_KEY = ("month", "hotel_id", "roominfo_id")
SERIES_VALUES = ("sum_money", "sum_live_days", "all_days", "live_rate")


def changed_rows(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows, by these columns, that one snapshot has more often than the other.

    A changed row is there as it was and as it is.  Both snapshots are counted
    together, each task its own part first, so there is no join.
    """
    both = old.select(*columns, F.lit(-1).alias("more")).unionByName(new.select(*columns, F.lit(1).alias("more")))
    return both.groupBy(*columns).agg(F.sum("more").alias("more")).where("more != 0").drop("more")


def touched_months(old_check_in: DataFrame, old_stay: DataFrame, check_in: DataFrame, stay: DataFrame) -> DataFrame:
    """The months (by their first day ``m0``) and rooms whose occupancy may differ."""
    columns = ["check_in_id", "roominfo_id", "checking_time", "true_chkout_time"]
    stays = changed_rows(old_stay, stay, columns)
    billed = changed_rows(old_check_in, check_in, ["check_in_id", "hotel_id", "sum_fee"]).select("check_in_id").distinct()
    of_billed = old_stay.select(*columns).unionByName(stay.select(*columns)).join(billed, "check_in_id", "left_semi")
    return st.stay_months(stays.unionByName(of_billed)).select("m0", "roominfo_id").distinct()


def occupancy_in(check_in: DataFrame, stay: DataFrame, touched: DataFrame) -> DataFrame:
    """The occupancy series of the ``touched`` months and rooms alone."""
    needed = st.stay_months(stay).join(touched, ["m0", "roominfo_id"], "left_semi")
    return st.occupancy_of(needed.join(check_in.select("check_in_id", "hotel_id", "sum_fee"), "check_in_id"))


def series_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows added to, changed in or removed from a series, with the values after."""
    side = lambda df, name: df.select(*SERIES_KEY, F.struct(*SERIES_VALUES).alias("row"), F.lit(name).alias("side"))
    row = lambda name: F.max(F.when(F.col("side") == name, F.col("row"))).alias(name)
    both = side(before, "old").unionByName(side(after, "new")).groupBy(*SERIES_KEY).agg(row("old"), row("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(*SERIES_KEY, change.alias("change"), "new.*")


def refreshed_months(stored: DataFrame, after: DataFrame, touched: DataFrame, months: Sequence[str]) -> DataFrame:
    """What these months of the stored series hold after the refresh."""
    here = F.col("month").isin(*months)
    rooms = touched.select(cal.yyyymm(F.col("m0")).alias("month"), "roominfo_id")
    kept = stored.where(here).join(rooms, ["month", "roominfo_id"], "left_anti")
    return kept.select(*SERIES_KEY, *SERIES_VALUES).unionByName(after.where(here))
