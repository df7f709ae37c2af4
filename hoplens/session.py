"""Session settings and the shared work folder.

Jobs that cut lineage or stage outputs write below the folder the cluster
names in ``spark.checkpoint.dir``. That setting is read from the session; only
when it is unset (local runs, tests) does :func:`work_dir` pick a private
folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "hoplens",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings every job relies on (UTC, AQE, no UI)."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in {**UTC_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Timestamps are UTC instants throughout; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged outputs.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory) when
    the cluster sets it. Only a local session without one gets a private
    folder; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # The context appends a random child folder; its parent is the shared root.
        return os.path.dirname(current.rstrip("/")).replace("file:", "", 1)
    if not spark.sparkContext.master.startswith("local"):
        # Executors on other machines cannot see a folder on this one.
        raise RuntimeError("set spark.checkpoint.dir to shared storage for checkpoints and staged outputs")
    local = tempfile.mkdtemp(prefix="hoplens-work-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique output location for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
