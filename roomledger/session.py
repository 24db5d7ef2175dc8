"""Session settings and shared scratch locations.

All jobs compute calendar values in UTC, so every job pins the session time
zone.  Intermediate outputs (streaming checkpoints, per-run warehouse
databases, lineage checkpoints) live under the folder named by
``spark.checkpoint.dir`` so that every executor can reach them; a private
temporary folder is only created for a local session that has none.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"
#: Settings for tables with long texts.  By default Python gets up to 64 MB or 10,000 rows at a time, and files are
#: read 4,096 rows at a time; a task holds each such batch several times over.
SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def use_utc(spark: SparkSession) -> None:
    """Make ``to_date``, ``date_format`` and timestamp literals work in UTC."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def use_small_batches(spark: SparkSession) -> None:
    """Read long texts, and send them to Python, in :data:`SMALL_BATCHES`.

    The settings count when rows are computed, not when a DataFrame is made, so
    they stay in the session.
    """
    for name, value in SMALL_BATCHES.items():
        spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from the session (the context's checkpoint directory or
    ``spark.checkpoint.dir``).  Only a local-mode session without one gets a
    fresh temporary folder; on a cluster the setting is required, because
    a machine-local folder is not visible to other executors.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a local SparkContext
        sc = None
    found = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        found = found.rstrip("/")
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example on HDFS or an object store)"
        )
    local = tempfile.mkdtemp(prefix="roomledger-")
    if sc is not None:
        sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/") if sc is not None else local


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder for one run."""
    safe = re.sub(r"[^A-Za-z0-9_]", "_", label)
    return f"{shared_dir(spark)}/roomledger/{safe}-{uuid.uuid4().hex[:12]}"


def run_database(spark: SparkSession, label: str) -> str:
    """Create a fresh catalog database stored under the shared folder.

    Jobs that write catalog tables use one per run so that a default
    ``ignore`` save never meets a table left behind by an earlier run.
    """
    name = re.sub(r"[^a-z0-9_]", "_", f"{label}_{uuid.uuid4().hex[:10]}".lower())
    location = run_dir(spark, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def target_database(spark: SparkSession, label: str, database: str | None = None) -> str:
    """The named database, created if there is none yet, or else a new one for this run."""
    if database is None:
        return run_database(spark, label)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return database
