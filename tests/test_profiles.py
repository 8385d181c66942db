"""Stored profiles that are not quite JSON, and labels with white space around them."""

import os

from pyspark.sql import functions as F

from pixelflow.operators.profiles import relabel_party, repair_profiles
from pixelflow.plans import profiles, segments
from pixelflow.sources.state import latest_state


def test_only_whole_arrays_of_strings_pass(spark):
    # made-up stored texts, some deliberately broken
    stored = {
        '["b", "a"]': "ok",
        "['a']": "repaired",
        '["a"] junk': "malformed",
        "[1,2]": "malformed",
        '[["a"]]': "malformed",
        '["a",]': "malformed",
        "[]": "empty",
        "null": "empty",
        "": "empty",
    }
    rows = spark.createDataFrame([(str(i), "t", text) for i, text in enumerate(stored)], "uid_key string, type_tag string, segments_json string")
    got = {int(r.uid): r.status for r in repair_profiles(rows).collect()}
    assert [got[i] for i in range(len(stored))] == list(stored.values())


def test_relabelled_segments_lose_all_white_space_around_them(spark):
    stored = spark.createDataFrame([("u", ["7:fp:1\n", " 8:tp:1"])], "uid string, segments array<string>")
    users = spark.createDataFrame([("u",)], "uid string")
    assert relabel_party(stored, users).select(F.explode("segments")).toPandas()["col"].tolist() == ["7:tp:1", "8:tp:1"]


def test_next_hour_builds_on_the_last_one(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    seen = segments.segment_membership(spark, root).select("last_seen")
    last = seen.agg(F.max("last_seen")).first()[0]
    before = seen.filter(F.col("last_seen") < last - 3_600).agg(F.max("last_seen")).first()[0]
    uids = []
    for as_of in (before, last):
        changed = profiles.hourly_profile_export(spark, root, as_of, resume=bool(uids))
        uids.append({r.uid for r in changed.collect()})
    assert all(uids)
    archive = latest_state(spark, "archive", root)
    assert {r.archived_at for r in archive.select("archived_at").distinct().collect()} == {before, last}
    kept = {r.uid for r in latest_state(spark, "profiles", root).filter(F.size("segments") > 0).collect()}
    assert uids[0] | uids[1] <= kept
    assert profiles.hourly_profile_export(spark, root, last, resume=True).isEmpty()
