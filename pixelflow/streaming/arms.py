"""Campaign and strategy arms kept current from the assignment stream.

An arm depends on the order of a user's records, so a record that arrives after later ones
can change the answer (it may be the user's true first record, or an earlier conflict).
Each micro-batch therefore:

1. sets aside records with a bad arm or no uid in a quarantine folder of that batch;
2. appends its good records to the record store, one folder per batch id;
3. finds the families it touches: a family is a (campaign, uid), and a strategy record
   belongs to its campaign's family, because a campaign conflict also dirties the strategies;
4. recomputes the closed-form arms of those families from all their stored records and
   replaces their rows in the arms snapshot. Families the batch did not touch keep theirs.

The record store is joined on (family, uid), so only touched families are re-read and
re-folded; every row of the result equals the batch fold over the whole input.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelflow.operators import experiments as xp
from pixelflow.streaming.runner import BatchSnapshots, run_available

FAMILY_KEY = ["family", "uid"]


def with_family(rows: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Adds `family`: the campaign of a campaign row, the parent campaign of a strategy row,
    or `~<strategy>` for a strategy that the hierarchy does not know."""
    parents = hierarchy.select(F.col("strategy_id").alias("_sid"), F.col("campaign_id").alias("_parent")).distinct()
    joined = rows.join(parents, (F.col("level") == F.lit(xp.STRATEGY)) & (F.col("entity_id") == F.col("_sid")), "left")
    family = (
        F.when(F.col("level") == F.lit(xp.CAMPAIGN), F.col("entity_id"))
        .otherwise(F.coalesce(F.col("_parent"), F.concat(F.lit("~"), F.col("entity_id"))))
    )
    return joined.withColumn("family", family).drop("_sid", "_parent")


class ArmStore:
    """The record store, the quarantine and the arms snapshots of one stream job."""

    def __init__(self, spark, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.arms = BatchSnapshots(spark, f"{self.base}/arms")

    def records_path(self, batch_id: int) -> str:
        return f"{self.base}/records/batch={batch_id}"

    def quarantine_path(self, batch_id: int) -> str:
        return f"{self.base}/quarantine/batch={batch_id}"

    def records(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/records")

    def quarantined(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.base}/quarantine")
        except AnalysisException:
            return None


def merge_batch(store: ArmStore, hierarchy: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
    kept, bad = xp.split_assignments(batch)
    bad.write.mode("overwrite").parquet(store.quarantine_path(batch_id))
    kept.write.mode("overwrite").parquet(store.records_path(batch_id))
    written = store.spark.read.parquet(store.records_path(batch_id))
    touched = with_family(written, hierarchy).select(*FAMILY_KEY).distinct()
    records = store.records().filter(F.col("batch") <= F.lit(batch_id)).drop("batch")
    affected = with_family(records, hierarchy).join(touched, FAMILY_KEY, "left_semi").drop("family")
    recomputed = with_family(xp.all_arms(affected, hierarchy), hierarchy)
    prior = store.arms.latest(before=batch_id)
    if prior is not None:
        recomputed = prior.join(touched, FAMILY_KEY, "left_anti").unionByName(recomputed)
    return store.arms.commit(recomputed, batch_id)


def stream_arms(assignments: DataFrame, hierarchy: DataFrame, store: ArmStore, checkpoint: str) -> DataFrame:
    """Runs the assignment stream to the end of its input; returns the arms table."""
    run_available(
        assignments.writeStream.foreachBatch(lambda df, batch_id: merge_batch(store, hierarchy, df, batch_id)),
        checkpoint,
    )
    latest = store.arms.latest()
    return latest.select(*xp.ARM_KEY, "at_ms")
