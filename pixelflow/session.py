"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "pixelflow",
    partition_bytes: str = "128m",
) -> SparkSession:
    """A session configured the way every job here expects: UTC, adaptive execution, UI off.

    On a cluster pass `master=None` (the launcher decides) and a shuffle partition count sized
    for the data, for example input bytes / 128 MB; adaptive execution then merges small
    shuffle partitions up to `partition_bytes` and splits skewed join partitions, so a hot key
    is read by several tasks instead of one. File scans are split at the same size.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "4")
        .config("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "256m")
        .config("spark.sql.files.maxPartitionBytes", partition_bytes)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for snapshots, quarantines, ledgers and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``, the same in every session, so jobs find the
    state and stream checkpoints of earlier runs. Only a local-mode session without one gets a
    fresh temporary folder, since a machine-local folder is useless to a cluster.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        found = tempfile.mkdtemp(prefix="pixelflow-")
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def new_path(spark: SparkSession, kind: str) -> str:
    """A path no earlier run has used, under ``work_dir/kind``; snapshots never overwrite."""
    return f"{work_dir(spark)}/pixelflow/{kind}/{uuid.uuid4().hex}"
