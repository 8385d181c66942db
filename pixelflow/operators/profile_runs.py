"""Many runs of the profile export in one pass, with the result that they would give one by one.

A run merges the segments that its users visited in the time before it. Profiles only grow, so a
segment changes a profile at most once: in the first run that sees it. What a profile holds after
a run follows from these first runs and from what was stored before them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelflow.operators.profiles import OUTCOMES
from pixelflow.operators.segments import HOUR, segment_hits


def visits_by_run(hits: DataFrame, first_run: int, last_run: int, seconds: int = HOUR) -> DataFrame:
    """(run, uid, segment): what each run sees, distinct.

    Runs follow each other every `seconds`. Each sees the visits up to its own time and not older
    than that, both ends included, so a visit at the very time of a run belongs to the next one too.
    """
    visits = segment_hits(hits).filter(F.col("at_s").between(first_run - seconds, last_run))
    run = (first_run + F.ceil((F.col("at_s") - first_run) / seconds) * seconds).cast("long")
    runs = F.when(run == F.col("at_s"), F.array(run, run + seconds)).otherwise(F.array(run))
    seen = visits.select("uid", "segment", F.explode(runs).alias("run"))
    return seen.filter(F.col("run").between(first_run, last_run)).distinct()


def merge_runs(visits: DataFrame, repaired: DataFrame) -> DataFrame:
    """(as_of, uid, segments, outcome) of every run and user that it saw, outcomes as in `merge_profiles`.

    `segments` is the whole set after the run; it is NULL where the run changed nothing.
    """
    firsts = visits.groupBy("uid", "segment").agg(F.min("run").alias("run")).groupBy("uid")
    firsts = firsts.agg(F.collect_list(F.struct("run", "segment")).alias("firsts"), F.min("run").alias("opened"))
    users = firsts.join(repaired.select("uid", F.col("segments").alias("old"), "status"), "uid", "left")
    rows = visits.select("uid", "run").distinct().join(users, "uid")
    old, run = F.coalesce("old", F.array().cast("array<string>")), F.col("run")
    new = F.transform(F.filter("firsts", lambda f: f["run"] == run), lambda f: f["segment"])
    held = F.transform(F.filter("firsts", lambda f: f["run"] <= run), lambda f: f["segment"])
    opens = run == F.col("opened")
    outcome = (
        F.when(opens & (F.col("status").isNull() | (F.col("status") == "empty")), F.lit("new"))
        .when(opens & (F.col("status") == "malformed"), F.lit("malformed"))
        .when(F.size(F.array_except(new, old)) > 0, F.lit("updated"))
        .otherwise(F.lit("same"))
    )
    merged = rows.withColumn("outcome", outcome)
    segments = F.when(F.col("outcome") != "same", F.array_sort(F.array_union(old, held)))
    return merged.select(run.alias("as_of"), "uid", segments.alias("segments"), "outcome")


def latest_profiles(changes: DataFrame) -> DataFrame:
    """(uid, segments) after the last change of each profile."""
    return changes.groupBy("uid").agg(F.max_by("segments", "as_of").alias("segments"))


def store_after(repaired: DataFrame, changes: DataFrame) -> DataFrame:
    """The repaired store (uid, segments, status) with the latest change of each profile. A text
    that couldn't be read stays `malformed` until its user is merged."""
    latest = latest_profiles(changes).withColumn("status", F.lit("ok"))
    return repaired.join(latest.select("uid"), "uid", "left_anti").select(latest.columns).unionByName(latest)


def run_stats(merged: DataFrame, runs: DataFrame, load: str) -> DataFrame:
    """A ledger row for each of the `runs` (as_of), as `load_stats` gives for one; runs that saw nobody have zeros."""
    counts = merged.groupBy("as_of").agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    filled = runs.join(counts, "as_of", "left").na.fill(0, list(OUTCOMES))
    return filled.select(
        F.lit(load).alias("load"), "as_of", "new", "updated", "same", "malformed",
        (F.col("new") + F.col("updated") + F.col("malformed")).alias("written"), F.lit(0).cast("long").alias("undecodable"),
    )
