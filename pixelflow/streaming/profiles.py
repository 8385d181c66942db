"""Incremental profile export: segments of the arriving hits merged into the profile store.

Each micro-batch turns its hits of the trailing window into per-user segment sets, merges
them into the previous store snapshot with the profile merge rules (set union; stored
malformed sets replaced; profiles never shrink), publishes the profiles whose set changed,
and commits the new store snapshot under its batch id. A batch replayed after a restart
rewrites its own snapshot and publish folder, so nothing is published twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelflow.operators import profiles as pr
from pixelflow.operators import segments as seg
from pixelflow.streaming.runner import BatchSnapshots, run_available

STORE_COLUMNS = ("uid", "segments", "status")


def incoming_sets(hits: DataFrame, as_of: int, seconds: int) -> DataFrame:
    """Each user's sorted segments among hits in [as_of - seconds, as_of]."""
    rows = seg.segment_hits(hits).filter(F.col("at_s").between(as_of - seconds, as_of))
    return seg.user_segment_sets(rows.select("segment", "uid"))


def merge_batch(
    store: BatchSnapshots,
    initial: DataFrame,
    hits: DataFrame,
    batch_id: int,
    as_of: int,
    seconds: int,
    publish_root: str,
    regions: Sequence[str],
) -> DataFrame:
    prior = store.latest(before=batch_id)
    current = initial if prior is None else prior
    merged = pr.merge_profiles(incoming_sets(hits, as_of, seconds), current)
    merged = merged.persist()
    changed = pr.changed_profiles(merged)
    pr.publish_profiles(changed, regions).write.mode("overwrite").partitionBy("region").parquet(
        f"{publish_root}/batch={batch_id}"
    )
    kept = current.join(merged.select("uid"), "uid", "left_anti").select(*STORE_COLUMNS)
    updated = merged.select("uid", "segments", F.lit("ok").alias("status"))
    out = store.commit(kept.unionByName(updated), batch_id)
    merged.unpersist()
    return out


def stream_profiles(
    hits: DataFrame,
    stored: DataFrame,
    store: BatchSnapshots,
    checkpoint: str,
    publish_root: str,
    as_of: int,
    seconds: int = seg.MONTH,
    regions: Sequence[str] = ("r1", "r2"),
) -> DataFrame:
    """Runs the hit stream to the end of its input; returns the store as (uid, segments).

    `stored` is the starting store as logged (uid_key, type_tag, segments_json); it is
    repaired once and used until the first batch commits its own snapshot.
    """
    initial = pr.repair_profiles(stored).select(*STORE_COLUMNS)
    run_available(
        hits.writeStream.foreachBatch(
            lambda df, batch_id: merge_batch(store, initial, df, batch_id, as_of, seconds, publish_root, regions)
        ),
        checkpoint,
    )
    latest = store.latest()
    current = initial if latest is None else latest
    return current.select("uid", "segments")
