"""Stream jobs against their batch twins over several micro-batches, a restart and late rows.

Each table of the odd set (nulls, repeated lines, repeated keys) is cut into three files.
The stream reads one file per micro-batch; it is stopped after two files, the third file is
added, and the stream is started again from its checkpoint. The third file holds the earliest
records, so it arrives after later ones.
"""

import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pixelflow.operators import experiments as xp
from pixelflow.operators import monitoring as mo
from pixelflow.operators import profiles as pr
from pixelflow.operators import segments as seg
from pixelflow.operators import sync as sy
from pixelflow.sources import lake
from pixelflow.streaming import alerts, arms, ingest, matches, membership, profiles
from pixelflow.streaming.runner import BatchSnapshots, folder_stream

AS_OF = 1_743_379_200


def _table(data_root, name):
    return os.path.join(data_root, "odd", f"{name}.parquet")


def _parts(spark, data_root, name, order, n=3):
    """The table cut into n pieces by `order`, the earliest piece last."""
    pdf = spark.read.parquet(_table(data_root, name)).toPandas().sort_values(order, kind="stable")
    size = -(-len(pdf) // n)
    pieces = [pdf.iloc[i * size : (i + 1) * size] for i in range(n)]
    return pieces[1:] + pieces[:1]


def _put(piece, folder, i):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pandas(piece, preserve_index=False), os.path.join(folder, f"part-{i}.parquet"))
    time.sleep(0.05)


def _same(got, want):
    got = got.select(*want.columns)
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def _staged(spark, data_root, tmp_path, name, order):
    """Writes two pieces now and returns a function that adds the last one."""
    folder = str(tmp_path / f"in_{name}")
    pieces = _parts(spark, data_root, name, order)
    _put(pieces[0], folder, 0)
    _put(pieces[1], folder, 1)
    return folder, lambda: _put(pieces[2], folder, 2)


def _stream(spark, folder, data_root, name):
    return folder_stream(spark, folder, _table(data_root, name), max_files_per_trigger=1)


def test_membership_stream_equals_batch(spark, data_root, tmp_path):
    hits_in, add_hits = _staged(spark, data_root, tmp_path, "site_hit", "at_ms")
    events_in, add_events = _staged(spark, data_root, tmp_path, "ad_event", "at_ms")
    state = BatchSnapshots(spark, str(tmp_path / "state"))
    ck = str(tmp_path / "ck")

    def run():
        return membership.stream_membership(
            _stream(spark, hits_in, data_root, "site_hit"), _stream(spark, events_in, data_root, "ad_event"), state, ck
        )

    run()
    add_hits()
    add_events()
    got = run()
    want = seg.segment_membership(spark.read.parquet(hits_in)).unionByName(
        seg.event_segments(spark.read.parquet(events_in))
    )
    _same(got, want)
    assert state.latest_id() >= 2
    again = run()
    _same(again, want)


def test_match_table_stream_equals_batch(spark, data_root, tmp_path):
    folder, add = _staged(spark, data_root, tmp_path, "sync_response", "at_ms")
    state = BatchSnapshots(spark, str(tmp_path / "state"))
    ck = str(tmp_path / "ck")
    matches.stream_match_table(_stream(spark, folder, data_root, "sync_response"), state, ck, AS_OF)
    add()
    got = matches.stream_match_table(_stream(spark, folder, data_root, "sync_response"), state, ck, AS_OF)
    _same(got, sy.match_table(spark.read.parquet(folder), AS_OF))


def test_arms_stream_equals_batch_with_late_records(spark, data_root, tmp_path):
    folder, add = _staged(spark, data_root, tmp_path, "assignment", ["at_ms", "seq"])
    hierarchy = spark.read.parquet(_table(data_root, "hierarchy"))
    store = arms.ArmStore(spark, str(tmp_path / "state"))
    ck = str(tmp_path / "ck")
    arms.stream_arms(_stream(spark, folder, data_root, "assignment"), hierarchy, store, ck)
    add()
    got = arms.stream_arms(_stream(spark, folder, data_root, "assignment"), hierarchy, store, ck)
    kept, bad = xp.split_assignments(spark.read.parquet(folder))
    _same(got, xp.all_arms(kept, hierarchy))
    assert store.quarantined().count() == bad.count()


def test_alert_stream_equals_batch_alerts(spark, data_root, tmp_path):
    responses_in, add_responses = _staged(spark, data_root, tmp_path, "sync_response", "at_ms")
    errors_in, add_errors = _staged(spark, data_root, tmp_path, "error_line", "line")
    sink, ck = str(tmp_path / "alerts"), str(tmp_path / "ck")

    def run():
        return alerts.stream_alerts(
            _stream(spark, responses_in, data_root, "sync_response"),
            _stream(spark, errors_in, data_root, "error_line"),
            sink,
            ck,
            factor=0.01,
            limit=5,
        )

    run()
    add_responses()
    add_errors()
    got = run()
    counts = mo.sync_error_counts(spark.read.parquet(responses_in))
    sync = (
        mo.sync_error_alerts(counts, mo.error_limits(spark, 0.01))
        .filter("alert")
        .select(
            F.lit("sync").alias("kind"),
            F.concat_ws(":", "feed", F.col("code").cast("string")).alias("key"),
            F.col("hour_start").alias("window_start"),
            F.col("responses").alias("count"),
        )
    )
    daily = (
        mo.invalid_id_alerts(spark.read.parquet(errors_in), 5)
        .filter("alert")
        .select(
            F.lit("invalid_uid").alias("kind"),
            F.lit(None).cast("string").alias("key"),
            F.unix_seconds(F.to_timestamp("day")).alias("window_start"),
            F.col("lines").alias("count"),
        )
    )
    want = sync.unionByName(daily)
    assert want.count() > 0
    _same(got, want)


def test_profile_stream_equals_batch_and_publishes_changes_once(spark, data_root, tmp_path):
    folder, add = _staged(spark, data_root, tmp_path, "site_hit", "at_ms")
    stored = spark.read.parquet(_table(data_root, "stored_profile"))
    store = BatchSnapshots(spark, str(tmp_path / "store"))
    ck, published = str(tmp_path / "ck"), str(tmp_path / "published")

    def run():
        return profiles.stream_profiles(
            _stream(spark, folder, data_root, "site_hit"), stored, store, ck, published, AS_OF
        )

    run()
    add()
    got = run()
    repaired = pr.repair_profiles(stored)
    active = seg.active_members(seg.segment_membership(spark.read.parquet(folder)), AS_OF, seg.MONTH)
    want = pr.profile_store(repaired, pr.merge_profiles(seg.user_segment_sets(active), repaired))

    def flat(df):
        return df.select("uid", F.array_join("segments", "|").alias("s"))

    _same(flat(got), flat(want))
    docs = spark.read.parquet(published)
    assert docs.groupBy("batch", "region", "uid").count().filter("count > 1").count() == 0
    run()
    assert spark.read.parquet(published).count() == docs.count()


def test_hit_ingest_stream_writes_each_line_once(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001", "site_hit.parquet")
    pdf = spark.read.parquet(src).toPandas().sort_values("at_ms", ascending=False, kind="stable")
    folder = str(tmp_path / "in")
    third = len(pdf) // 3
    _put(pdf.iloc[:third], folder, 0)
    # the last piece holds the oldest lines and repeats some of the first, as a re-rotated file would
    rest = [pdf.iloc[third : 2 * third], pd.concat([pdf.iloc[2 * third :], pdf.iloc[:5]])]
    _put(rest[0], folder, 1)

    def make():
        return folder_stream(spark, folder, src, max_files_per_trigger=1)

    root, ck = str(tmp_path / "lake"), str(tmp_path / "ck")
    ingest.stream_hit_ingest(make(), root, ck)
    _put(rest[1], folder, 2)
    got = ingest.stream_hit_ingest(make(), root, ck)
    want = _rows(lake.lake_rows(lake.typed_hits(spark.read.parquet(src))))
    assert _rows(got) == want
    assert _rows(lake.read_lake(spark, root, "tenant_first")) == want
    again = ingest.stream_hit_ingest(make(), root, ck)
    assert _rows(again) == want


def _rows(df):
    cols = ["src_file", "line_no", "day", "hour", "tenant", "uid", "at_ms", "segment"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("job", ["stream_match_table", "stream_arms"])
def test_plan_resumes_from_its_checkpoint(spark, data_root, job):
    from pixelflow.plans import streams

    root = os.path.join(data_root, "sf0.001")
    first = getattr(streams, job)(spark, root)
    n = first.count()
    assert getattr(streams, job)(spark, root).count() == n


def test_only_the_last_snapshots_of_a_run_stay(spark, tmp_path):
    base = str(tmp_path / "state")
    BatchSnapshots(spark, base).commit(spark.range(1), 0)
    state = BatchSnapshots(spark, base)
    for batch in range(1, 7):
        state.commit(spark.range(batch), batch)
    assert sorted(os.listdir(f"{base}/snap")) == ["batch=0", "batch=4", "batch=5", "batch=6"]
    assert state.latest().count() == 6 and state.latest(before=6).count() == 5
