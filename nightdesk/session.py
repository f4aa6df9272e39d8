"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Settings the jobs are designed for on a cluster: a UTC clock, adaptive execution with skew
# handling, and partitions sized for shuffles of large snapshots.
CLUSTER_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def apply_cluster_settings(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add ``CLUSTER_SETTINGS`` to a session builder (``spark.checkpoint.dir`` is the caller's to set)."""
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    return builder


def local_session(cores: int = 8, app: str = "nightdesk") -> SparkSession:
    """A local session with settings that suit the jobs (UTC clock, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _checkpoint_base(spark: SparkSession) -> str | None:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the cluster's shared checkpoint location.

    The location is read from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory).  Only a local-mode session without one gets a
    temporary folder, so that tests and single-machine runs work; on a
    cluster the setting is required, since a machine-local folder would not
    be visible to the executors.
    """
    base = _checkpoint_base(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        base = tempfile.mkdtemp(prefix="nightdesk-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return "/".join([base.rstrip("/"), *parts, uuid.uuid4().hex])
