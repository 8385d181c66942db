"""State tables kept as Parquet snapshots under the shared work folder.

No table format with in-place updates is assumed: every state change writes a new snapshot
to a fresh path, and a path being read is never overwritten. Writing and reading back also
cuts the lineage of long jobs, so a lost executor recomputes from the snapshot.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pixelflow.session import new_path, work_dir


def write_snapshot(df: DataFrame, kind: str, partition_by: Sequence[str] = ()) -> str:
    """Writes `df` to a new snapshot path of this kind and returns the path."""
    path = new_path(df.sparkSession, kind)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def snapshot(df: DataFrame, kind: str) -> DataFrame:
    """Materialises `df` as a snapshot and returns the snapshot as a DataFrame."""
    return df.sparkSession.read.parquet(write_snapshot(df, kind))


def quarantine(df: DataFrame, kind: str) -> str:
    """Sets rows aside in a quarantine table of this kind; returns its path."""
    return write_snapshot(df, f"quarantine/{kind}")


def ledger_path(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/pixelflow/ledger/{name}"


def read_ledger(spark: SparkSession, name: str) -> DataFrame | None:
    """The rows of all runs so far, or None before the first."""
    try:
        return spark.read.parquet(ledger_path(spark, name))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_ledger(df: DataFrame, name: str) -> str:
    """Appends run rows to the named ledger table, which accumulates across runs."""
    path = ledger_path(df.sparkSession, name)
    df.write.mode("append").parquet(path)
    return path


def _state_ledger(kind: str, source: str) -> str:
    return f"state/{kind}-{hashlib.md5(source.rstrip('/').encode()).hexdigest()[:12]}"


def save_state(df: DataFrame, kind: str, source: str) -> DataFrame:
    """Writes the state that a job over `source` leaves to its next run, and reads it back."""
    spark = df.sparkSession
    path = write_snapshot(df, kind)
    append_ledger(spark.createDataFrame([(path, time.time_ns())], "path string, written_ns long"), _state_ledger(kind, source))
    return spark.read.parquet(path)


def latest_state(spark: SparkSession, kind: str, source: str) -> DataFrame | None:
    """The state that the last run over `source` left, or None before the first."""
    saved = read_ledger(spark, _state_ledger(kind, source))
    return None if saved is None else spark.read.parquet(saved.orderBy("written_ns", ascending=False).first()["path"])
