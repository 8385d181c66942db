"""Properties of the arm, membership and profile jobs on generated inputs.

Assignment logs are generated at random (few users, campaigns and strategies, so records
collide, tie on time and switch arms) and the closed-form arms are compared with the
record-by-record SQL fold in DuckDB.
"""

import os

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pixelflow.operators import experiments as xp
from pixelflow.operators import profiles as pr
from pixelflow.operators import segments as seg
from pixelflow.plans import experiments as plans

HIERARCHY = [("S1", "C1"), ("S2", "C1"), ("S3", "C2")]
UIDS = ("u1", "u2", "u3", "-")
ARMS = ("T", "C", "N", "T", "C", "N", "X")


def _records(draw_list):
    rows = []
    for seq, (at, uid, level, entity, arm) in enumerate(draw_list):
        rows.append((seq, at, uid, level, entity, arm))
    return pd.DataFrame(rows, columns=["seq", "at_ms", "uid", "level", "entity_id", "arm"]).astype(
        {"seq": "int64", "at_ms": "int64"}
    )


record = st.tuples(
    st.integers(min_value=0, max_value=6).map(lambda t: t * 1000),
    st.sampled_from(UIDS),
    st.sampled_from(("C", "TS", "TS")),
    st.sampled_from(("C1", "C2", "S1", "S2", "S3", "S9")),
    st.sampled_from(ARMS),
)


def _sql_arms(records: pd.DataFrame, sql: str):
    con = duckdb.connect()
    con.register("assignment", records)
    con.register("hierarchy", pd.DataFrame(HIERARCHY, columns=["strategy_id", "campaign_id"]))
    return sorted(con.execute(sql).fetchall())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=14))
def test_closed_form_arms_equal_the_serial_fold(spark, rows):
    records = _records(rows)
    df = spark.createDataFrame(records)
    hierarchy = spark.createDataFrame(HIERARCHY, "strategy_id string, campaign_id string")
    kept, _ = xp.split_assignments(df)
    campaign = sorted(tuple(r) for r in xp.campaign_arms(kept).collect())
    strategy = sorted(tuple(r) for r in xp.strategy_arms(kept, hierarchy).collect())
    assert campaign == _sql_arms(records, plans.CAMPAIGN_ARMS_SQL)
    assert strategy == _sql_arms(records, plans.STRATEGY_ARMS_SQL)


def test_arms_have_one_row_per_key_but_the_extra_n(spark, data_root):
    root = os.path.join(data_root, "odd")
    arms = xp.all_arms(
        xp.split_assignments(spark.read.parquet(os.path.join(root, "assignment.parquet")))[0],
        spark.read.parquet(os.path.join(root, "hierarchy.parquet")),
    )
    main = arms.filter(F.col("arm") != "N").groupBy("level", "entity_id", "uid").count()
    assert main.filter("count > 1").count() == 0
    extra_n = arms.filter((F.col("arm") == "N") & (F.col("level") == "C")).groupBy("entity_id", "uid").count()
    assert extra_n.filter("count > 1").count() == 0


def test_membership_is_ordered_and_survives_repartitioning(spark, data_root):
    hits = spark.read.parquet(os.path.join(data_root, "odd", "site_hit.parquet"))
    m = seg.segment_membership(hits)
    assert m.filter(F.col("first_seen") > F.col("last_seen")).count() == 0
    shuffled = seg.segment_membership(hits.repartition(7, "src_file"))
    assert m.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(m).count() == 0
    again = seg.segment_membership(hits, prior=m)
    assert m.exceptAll(again).count() == 0 and again.exceptAll(m).count() == 0


def test_merging_a_merge_again_changes_nothing(spark, data_root):
    root = os.path.join(data_root, "odd")
    stored = pr.repair_profiles(spark.read.parquet(os.path.join(root, "stored_profile.parquet")))
    hits = spark.read.parquet(os.path.join(root, "site_hit.parquet"))
    incoming = seg.user_segment_sets(seg.segment_membership(hits))
    merged = pr.merge_profiles(incoming, stored)
    store = pr.profile_store(stored, merged).withColumn("status", F.lit("ok"))
    twice = pr.merge_profiles(incoming, store)
    assert twice.filter(F.col("outcome") != "same").count() == 0


def test_eight_cohorts_partition_the_union(spark, data_root):
    root = os.path.join(data_root, "odd")
    kept, _ = xp.split_assignments(spark.read.parquet(os.path.join(root, "assignment.parquet")))
    arms = xp.all_arms(kept, spark.read.parquet(os.path.join(root, "hierarchy.parquet")))
    membership = seg.segment_membership(spark.read.parquet(os.path.join(root, "site_hit.parquet")))
    pairs = (
        arms.filter((F.col("level") == "TS") & F.col("arm").isin("T", "C"))
        .groupBy("entity_id")
        .count()
        .orderBy(F.desc("count"), "entity_id")
        .limit(2)
        .collect()
    )
    a, b = pairs[0].entity_id, pairs[1].entity_id
    cohorts = xp.exclusive_cohorts(arms, membership, a, b)
    overall = cohorts.filter(F.col("segment").isNull()).collect()
    assert len(overall) == 8
    union = arms.filter((F.col("level") == "TS") & F.col("entity_id").isin(a, b) & F.col("arm").isin("T", "C"))
    assert sum(r.users for r in overall) == union.select("uid").distinct().count() > 0
