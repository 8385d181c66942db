"""Defaults shared by the jobs: job time and the tables every report starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelflow.operators import segments as seg
from pixelflow.sources.tables import read_table

AS_OF = 1_743_379_200  # job time of the reports, epoch seconds (2025-03-31 00:00 UTC)
AS_OF_MS = AS_OF * 1000


def membership(spark: SparkSession, root: str) -> DataFrame:
    """Site-segment membership rebuilt from the whole hit log, canonical host only."""
    return seg.segment_membership(read_table(spark, root, "site_hit"))


def any_host_membership(spark: SparkSession, root: str) -> DataFrame:
    """Segment membership from hits on every tracking host, as the overlap report counts it."""
    return seg.segment_membership(read_table(spark, root, "site_hit"), host=None)
