"""Newly rotated hit files moved into the lake exactly once.

Each micro-batch adds the lines that the lake lacks, however late their files arrive, to both
copies. A batch that is replayed after a restart therefore adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pixelflow.sources import lake
from pixelflow.streaming.runner import run_available


def stream_hit_ingest(hits: DataFrame, lake_root: str, checkpoint: str) -> DataFrame:
    """Runs a stream of the hit log to the end of its input and returns the date-first copy."""

    def load(batch: DataFrame, batch_id: int) -> None:
        lake.write_lake(lake.type_hit_lines(batch), lake_root)

    run_available(hits.writeStream.foreachBatch(load), checkpoint)
    return lake.read_lake(hits.sparkSession, lake_root)
