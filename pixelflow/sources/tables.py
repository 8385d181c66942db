"""Reading the platform's log and state tables, one Parquet dataset per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "site_hit",
    "ad_event",
    "sync_request",
    "sync_response",
    "assignment",
    "win",
    "hierarchy",
    "bid_request",
    "conversion",
    "stored_profile",
    "audience_feed",
    "error_line",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table as a DataFrame; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))
