"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic (overflow and malformed casts fail
# the job), adaptive execution with skew splitting, and a fixed session time zone.
JOB_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    # Plans of whole-feed jobs are deep; keep their text (logs, adaptive updates) bounded.
    "spark.sql.maxPlanStringLength": "200000",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = (
        SparkSession.builder.master(master)
        .appName("dinerops")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**JOB_CONF, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the job settings to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job state, taken from ``spark.checkpoint.dir``.

    Jobs write restartable state and lineage-cutting tables here.  The setting must
    name storage every executor can reach; it is never replaced by a local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/dinerops/{purpose}-{uuid.uuid4().hex[:12]}"
