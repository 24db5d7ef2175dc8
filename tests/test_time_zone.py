"""Every batch job reports in UTC, whatever time zone its session was opened in."""

import inspect

import pytest
from pyspark.sql import functions as F

from roomledger.plans import calendar, reports, reviews
from support import data_dir

# These use the processing day or train a model, or write tables named by the caller.
VARIES = {"stamp_reviews", "review_risk", "daily_review_stats", "review_alert_daily_counts", "cancellation_model", "review_rejects"}
JOBS = [
    job
    for module in (calendar, reports, reviews)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_") and name not in VARIES
]


def checksum(df):
    """Rows and a sum of row hashes; doubles are rounded, as their last digits depend on the order of sums."""
    cols = [F.round(c, 4) if t == "double" else F.col(c).cast("string") for c, t in df.dtypes if t != "binary"]
    return df.agg(F.count("*"), F.sum(F.xxhash64(*cols).cast("decimal(38,0)"))).first()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_first_run_in_another_zone_equals_utc(spark, job):
    far = spark.newSession()
    far.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    assert checksum(job(far, data_dir("sf0.001"))) == checksum(job(spark, data_dir("sf0.001")))
