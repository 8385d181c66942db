"""Stream jobs over the log folders of a table root, each run until its input is used up.

Every job keeps its checkpoint and state in a folder fixed for its input under the shared
work folder, so calling a job again resumes from its checkpoint: files already processed are
not read again, and the returned table is the state after all input so far.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pixelflow.operators import monitoring as mo
from pixelflow.plans.common import AS_OF
from pixelflow.plans.experiments import CAMPAIGN_ARMS_SQL, STRATEGY_ARMS_SQL
from pixelflow.plans.ingest import WRITE_HIT_LAKE_SQL
from pixelflow.plans.profiles import MERGE_PROFILES_SQL, REPAIR_PROFILES_SQL
from pixelflow.plans.monitoring import INVALID_ID_ALERTS_SQL, SAMPLE_FACTOR, SYNC_ERROR_ALERTS_SQL
from pixelflow.plans.segments import EVENT_SEGMENTS_SQL, SEGMENT_MEMBERSHIP_SQL
from pixelflow.plans.sync import MATCH_TABLE_SQL
from pixelflow.sources.tables import read_table
from pixelflow.streaming import alerts, arms, ingest, matches, membership, profiles
from pixelflow.streaming.runner import BatchSnapshots, job_dir, table_stream


def _dir(spark: SparkSession, job: str, root: str) -> str:
    return job_dir(spark, job, hashlib.md5(root.rstrip("/").encode()).hexdigest()[:12])


def stream_membership(spark: SparkSession, root: str) -> DataFrame:
    base = _dir(spark, "membership", root)
    state = BatchSnapshots(spark, f"{base}/state")
    return membership.stream_membership(
        table_stream(spark, root, "site_hit"), table_stream(spark, root, "ad_event"), state, f"{base}/checkpoint"
    )


def stream_match_table(spark: SparkSession, root: str) -> DataFrame:
    base = _dir(spark, "match_table", root)
    state = BatchSnapshots(spark, f"{base}/state")
    return matches.stream_match_table(table_stream(spark, root, "sync_response"), state, f"{base}/checkpoint", AS_OF)


def stream_alerts(spark: SparkSession, root: str, factor: float = SAMPLE_FACTOR) -> DataFrame:
    base = _dir(spark, "alerts", root)
    return alerts.stream_alerts(
        table_stream(spark, root, "sync_response"),
        table_stream(spark, root, "error_line"),
        f"{base}/alerts",
        f"{base}/checkpoint",
        factor=factor,
        limit=mo.INVALID_UID_LIMIT,
    )


def stream_arms(spark: SparkSession, root: str) -> DataFrame:
    base = _dir(spark, "arms", root)
    store = arms.ArmStore(spark, f"{base}/state")
    return arms.stream_arms(
        table_stream(spark, root, "assignment"), read_table(spark, root, "hierarchy"), store, f"{base}/checkpoint"
    )


def stream_hit_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = _dir(spark, "hit_ingest", root)
    return ingest.stream_hit_ingest(
        table_stream(spark, root, "site_hit"), f"{base}/lake", f"{base}/checkpoint"
    ).select("src_file", "line_no", "day", "hour", "tenant", "uid", "at_ms", "segment")


def stream_profiles(spark: SparkSession, root: str) -> DataFrame:
    base = _dir(spark, "profiles", root)
    store = BatchSnapshots(spark, f"{base}/store")
    return profiles.stream_profiles(
        table_stream(spark, root, "site_hit"),
        read_table(spark, root, "stored_profile"),
        store,
        f"{base}/checkpoint",
        f"{base}/published",
        AS_OF,
    )



# --------------------------------------------------------------------------- reference SQL
# What each stream holds after all input, as DuckDB statements over the same tables.

# Site and ad-event membership together.
STREAM_MEMBERSHIP_SQL = f"({SEGMENT_MEMBERSHIP_SQL}) UNION ALL ({EVENT_SEGMENTS_SQL})"

# The match table at the job time.
STREAM_MATCH_TABLE_SQL = MATCH_TABLE_SQL

# Campaign arms (level C) beside strategy arms (level TS).
STREAM_ARMS_SQL = f"""
SELECT 'C' AS level, entity_id, uid, arm, at_ms FROM ({CAMPAIGN_ARMS_SQL})
UNION ALL
SELECT 'TS' AS level, entity_id, uid, arm, at_ms FROM ({STRATEGY_ARMS_SQL})
"""

# Alerting sync-error hours and invalid-cookie days.
STREAM_ALERTS_SQL = f"""
SELECT 'sync' AS kind, feed || ':' || CAST(code AS VARCHAR) AS key, hour_start AS window_start,
       responses AS "count"
FROM ({SYNC_ERROR_ALERTS_SQL}) WHERE alert
UNION ALL
SELECT 'invalid_uid' AS kind, NULL AS key, CAST(epoch(CAST(day AS TIMESTAMP)) AS BIGINT) AS window_start,
       lines AS "count"
FROM ({INVALID_ID_ALERTS_SQL}) WHERE alert
"""

# The lake after all hit files: one row per distinct logged line.
STREAM_HIT_INGEST_SQL = WRITE_HIT_LAKE_SQL

# The profile store after all hits: merged users replaced, other stored users kept.
STREAM_PROFILES_SQL = f"""
WITH rep AS ({REPAIR_PROFILES_SQL}), mer AS ({MERGE_PROFILES_SQL})
SELECT uid, segments FROM rep WHERE uid NOT IN (SELECT uid FROM mer)
UNION ALL
SELECT uid, segments FROM mer
"""
