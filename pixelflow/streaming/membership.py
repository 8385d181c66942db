"""Segment membership kept current from the hit and ad-event streams.

Each micro-batch is reduced to (segment, uid, first_seen, last_seen) with a partial
aggregation, then folded with min/max into the previous snapshot. Min and max do not care
about order or repeats, so late lines lower first_seen or raise last_seen exactly as a batch
rebuild would, and a replayed line changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelflow.functions.fields import MISSING, epoch_seconds
from pixelflow.functions.ids import hit_uid
from pixelflow.operators import segments as seg
from pixelflow.streaming.runner import BatchSnapshots, run_available


def site_rows(hits: DataFrame, host: str | None = seg.CANONICAL_HOST) -> DataFrame:
    """(segment, uid, first_seen, last_seen) rows of site hits that name a segment."""
    return seg.segment_hits(hits, host).select(
        "segment", "uid", F.col("at_s").alias("first_seen"), F.col("at_s").alias("last_seen")
    )


def event_rows(ad_events: DataFrame) -> DataFrame:
    """The same rows for ad events, in `<event>:sp:ts=<cid>` or `<event>:sp:all` segments."""
    name = F.when(
        F.col("cid") != F.lit(MISSING), F.concat(F.col("event"), F.lit(":sp:ts="), F.col("cid"))
    ).otherwise(F.concat(F.col("event"), F.lit(":sp:all")))
    at_s = epoch_seconds("at_ms")
    return ad_events.select(
        name.alias("segment"), hit_uid().alias("uid"), at_s.alias("first_seen"), at_s.alias("last_seen")
    ).filter(F.col("uid").isNotNull())


def merge_batch(state: BatchSnapshots, rows: DataFrame, batch_id: int) -> DataFrame:
    """Folds one micro-batch of membership rows into the snapshot of the batches before it."""
    prior = state.latest(before=batch_id)
    batch = seg.fold_membership(rows)
    merged = batch if prior is None else seg.fold_membership(batch.unionByName(prior))
    return state.commit(merged, batch_id)


def stream_membership(hits: DataFrame, ad_events: DataFrame, state: BatchSnapshots, checkpoint: str) -> DataFrame:
    """Runs the site and ad-event streams to the end of their input; returns the state."""
    rows = site_rows(hits).unionByName(event_rows(ad_events))
    run_available(
        rows.writeStream.foreachBatch(lambda df, batch_id: merge_batch(state, df, batch_id)),
        checkpoint,
    )
    return state.latest()
