"""The hourly export over a period: many runs in one pass against one run after the other."""

from pyspark.sql import functions as F

from pixelflow.operators import profiles as pr
from pixelflow.operators import segments as seg
from pixelflow.plans import profiles as pro

FIRST, HOUR = 1_740_790_800, 3600


def _tables(spark, root):
    """Made-up hits on and around the hours of six runs, and stored profiles of every state."""
    visits = [
        ("a", "s1", 0), ("a", "s1", 10), ("a", "s2", HOUR), ("a", "s3", HOUR + 1), ("b", "s1", -HOUR), ("b", "s2", -HOUR - 1),
        ("c", "s1", 5), ("c", "s4", 2 * HOUR), ("d", "s1", 3 * HOUR), ("e", "s9", 4 * HOUR + 7), ("e", "s1", 5 * HOUR), ("f", "s1", 5 * HOUR + 1),
    ]
    rows = [(f"ruid={u}", "-", s, "px.adsnet.test", (FIRST + t) * 1000 + 999 * (t % HOUR > 0)) for u, s, t in visits]
    rows.append(("ruid=a", "-", "alias", "px2.adsnet.test", FIRST * 1000))
    spark.createDataFrame(rows, "uid_got string, uid_set string, segment string, host string, at_ms long").write.parquet(f"{root}/site_hit.parquet")
    stored = [("A", '["s1"]'), ("C", "[oops"), ("D", "['s1']"), ("E", "[]"), ("Z", '["old"]'), ("LAST_WRITE", None)]
    spark.createDataFrame(stored, "uid_key string, segments_json string").write.parquet(f"{root}/stored_profile.parquet")


def _one_by_one(spark, root, runs):
    """Each run on its own, from the store that the one before left; its hits end at its own time."""
    hits, store, found, stores = spark.read.parquet(f"{root}/site_hit.parquet"), pro.repair_profiles(spark, root), set(), {}
    for as_of in runs:
        seen = seg.segment_hits(hits).filter(F.col("at_s").between(as_of - HOUR, as_of))
        merged = pr.merge_profiles(seg.user_segment_sets(seen), store)
        found |= {(as_of, r.uid, tuple(r.segments), r.outcome) for r in pr.changed_profiles(merged).collect()}
        rows = {r.uid: (r.uid, r.segments, r.status) for r in store.collect()} | {r.uid: (r.uid, r.segments, "ok") for r in merged.collect()}
        stores[as_of] = {(uid, tuple(segments)) for uid, segments, _ in rows.values()}
        store = spark.createDataFrame(list(rows.values()), store.schema)
    return found, stores


def test_backfill_equals_single_runs_and_goes_on_after_a_stop(spark, tmp_path):
    root = str(tmp_path / "tables")
    _tables(spark, root)
    last = FIRST + 5 * HOUR
    want, stores = _one_by_one(spark, root, range(FIRST, last + 1, HOUR))
    assert {outcome for *_, outcome in want} == {"new", "updated", "malformed"}

    def rows(df):
        return sorted((r.as_of, r.uid, tuple(r.segments), r.outcome) for r in df.collect())

    stopped = pro.profile_export_backfill(spark, root, FIRST, FIRST + 2 * HOUR, runs_at_once=2)
    assert rows(stopped) == sorted(r for r in want if r[0] <= FIRST + 2 * HOUR)
    assert rows(pro.profile_export_backfill(spark, root, FIRST, last, runs_at_once=5)) == sorted(want)
    assert [r.last_run for r in pro.finished_runs(spark, root, FIRST)] == [FIRST + HOUR, FIRST + 2 * HOUR, last]
    for as_of, store in stores.items():
        assert {(r.uid, tuple(r.segments)) for r in pro.profiles_after(spark, root, as_of, FIRST).collect()} == store
