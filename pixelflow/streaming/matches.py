"""The partner match table kept current from the match-response stream.

Valid responses of each micro-batch are reduced to the latest (matched_at, partner_uid) per
uid and folded with max into the previous snapshot; rows whose 182-day lifetime has run out
at the job time are dropped. The max is order-free, so any split into batches and any late
response give the batch table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelflow.operators import sync as sy
from pixelflow.streaming.runner import BatchSnapshots, run_available


def merge_batch(state: BatchSnapshots, responses: DataFrame, batch_id: int, as_of: int) -> DataFrame:
    rows = (
        sy.match_status(responses)
        .filter(F.col("status") == F.lit("ok"))
        .select("uid", "partner_uid", F.col("at_ms").alias("matched_at"))
    )
    prior = state.latest(before=batch_id)
    if prior is not None:
        rows = rows.unionByName(prior.select("uid", "partner_uid", "matched_at"))
    merged = sy.with_expiry(sy.fold_matches(rows), as_of)
    return state.commit(merged, batch_id)


def stream_match_table(responses: DataFrame, state: BatchSnapshots, checkpoint: str, as_of: int) -> DataFrame:
    """Runs the response stream to the end of its input; returns the current match table."""
    run_available(
        responses.writeStream.foreachBatch(lambda df, batch_id: merge_batch(state, df, batch_id, as_of)),
        checkpoint,
    )
    latest = state.latest()
    return latest.select("uid", "partner_uid", "matched_at", "expires_at")
