"""Session settings the jobs rely on.

The jobs never change the time zone or the ANSI mode of a session: every
date and hour is derived from epoch microseconds, so results do not
depend on ``spark.sql.session.timeZone``.  What they do rely on is the
adaptive planner, which sizes shuffles at run time, turns a join into a
broadcast only after measuring the small side, and splits skewed join
partitions (one flight can carry a tenth of all legs).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def builder(app_name: str = "flightmart", master: str | None = None, shuffle_partitions: int | None = None):
    """A session builder with the adaptive settings applied."""
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # checkpoints of iterative jobs are removed once no longer referenced
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        b = b.master(master)
    for key, value in ADAPTIVE_SETTINGS.items():
        b = b.config(key, value)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  When the session names none, a folder under the
    session's warehouse directory (the cluster's shared table storage) is
    used and set as the checkpoint directory; the jobs never pick a
    machine-local temporary folder themselves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_flightmart_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a frame that reads it back.

    The rows are persisted while the checkpoint is taken: an eager
    checkpoint first runs a job to compute the rows and then writes them,
    and without the cache it would compute them twice.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint root for one job's state."""
    return "/".join([checkpoint_root(spark), "flightmart", *parts])


def lasting_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder under the checkpoint root that every run of a job on the same inputs finds again."""
    return state_path(spark, job, hashlib.sha256("\n".join(inputs).encode()).hexdigest()[:32])


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return state_path(spark, job, uuid.uuid4().hex)
