"""Text log readers by round trip: table rows are written as gzip log lines in each layout to
a fresh folder, read back, and compared with the table."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from pixelflow.functions.fields import MISSING
from pixelflow.sources import logs

PREFIX_COLS = (
    "uid_got", "uid_set", "uid_reset", "time_iso", "at_ms", None, "device", "os", None, "city", "country",
    "latitude", "longitude", "region", "scheme", "referer", "user_agent", "ip", "request_time",
)


def _line(df, positions: dict, count: int):
    """A tab-joined line with column `positions[i]` at field i, or `-` where none is given."""
    cols = []
    for i in range(count):
        name = positions.get(i)
        cols.append(F.lit(MISSING) if name is None else F.coalesce(F.col(name).cast("string"), F.lit(MISSING)))
    return df.select(F.concat_ws("\t", *cols).alias("value"))


def _write_read(spark, lines, folder):
    lines.write.mode("overwrite").option("compression", "gzip").text(folder)
    return logs.read_text_lines(spark, folder)


def _same(got, want):
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_site_hit_lines_round_trip(spark, odd, tmp_path):
    hits = spark.read.parquet(os.path.join(odd, "site_hit.parquet"))
    pos = {i: c for i, c in enumerate(PREFIX_COLS) if c}
    pos.update({19: "host", 22: "client", 23: "collection", 24: "segment", 25: "pixel_id", 26: "path", 27: "cookies", 33: "browser", 34: "a1", 35: "a2"})
    back = logs.read_site_hits(_write_read(spark, _line(hits, pos, logs.SITE_HIT_FIELDS), str(tmp_path / "hits")))
    cols = sorted(set(pos.values()))
    _same(back.select(*cols), hits.select(*cols))
    assert back.filter(F.col("a3") != MISSING).count() == 0


def test_ad_event_lines_round_trip(spark, odd, tmp_path):
    events = spark.read.parquet(os.path.join(odd, "ad_event.parquet"))
    pos = {0: "uid_got", 1: "uid_set", 3: "time_iso", 4: "at_ms", 16: "user_agent", 17: "ip"}
    pos.update({20: "event", 21: "iid", 22: "cid", 23: "crid", 24: "r", 28: "exchange", 29: "ssp"})
    back = logs.read_ad_events(_write_read(spark, _line(events, pos, logs.AD_EVENT_FIELDS), str(tmp_path / "ev")))
    cols = sorted(set(pos.values()))
    _same(back.select(*cols), events.select(*cols))


def test_match_response_lines_round_trip(spark, odd, tmp_path):
    responses = spark.read.parquet(os.path.join(odd, "sync_response.parquet"))
    names = ("time_iso", "at_ms", "request_time", "origin", "gid", "cver", "push", "error", "ula", "cm", "hm", "uid_got", "uid_set", "cookies")
    got = None
    for feed, count in (("g1", 14), ("g2", 15)):
        pos = dict(enumerate(names))
        if count == 15:
            pos[14] = "status"
        rows = responses.filter(F.col("feed") == feed)
        back = logs.read_match_responses(_write_read(spark, _line(rows, pos, count), str(tmp_path / feed)), feed)
        got = back if got is None else got.unionByName(back)
    cols = ["feed", *names]
    _same(got.select(*cols), responses.select(*cols))


def test_bid_request_fields_by_position(spark, odd, tmp_path):
    bids = spark.read.parquet(os.path.join(odd, "bid_request.parquet"))
    back = logs.read_bidder_logs(_write_read(spark, _line(bids, {3: "exchange", 6: "cookie"}, 7), str(tmp_path / "b")), "bid_request")
    _same(back, bids.select("exchange", "cookie"))


def test_sync_logs_union_with_direction(spark):
    out = "\t".join(["-"] * 20 + ["3", "1,2", "-", "https://p.test/", "-", "-", "-", "-", "s", "d", "-", "seg", "ruid=AB", "c"])
    inb = "\t".join(["-"] * 20 + ["7", "https://x.test/", "[ruid=CD; a=1]", "-", "-", "px.adsnet.test", "GP: 1"])
    got = logs.read_sync_requests(
        spark.createDataFrame([(out,)], "value string"), spark.createDataFrame([(inb,)], "value string")
    )
    rows = {r.direction: r for r in got.collect()}
    assert rows["out"].partner == "3" and rows["out"].npc == "1,2" and rows["out"].cookies == "ruid=AB"
    assert rows["in"].cookies == "ruid=CD; a=1" and rows["in"].push == "GP: 1" and rows["in"].npc is None


def test_access_log_lines(spark):
    # made-up access-log lines, one of them malformed
    lines = [
        '10.1.2.3 - - [01/Mar/2025:00:00:07 +0000] "GET /man/site/1/2/ HTTP/1.1" 302 0 "https://r.test/" "UA 1" "1.1.1.1, 10.1.2.3"',
        'garbage line',
    ]
    got = logs.read_access_log(spark.createDataFrame([(v,) for v in lines], "value string")).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.ip, r.status, r.bytes, r.request, r.forwarded_for) == ("10.1.2.3", 302, 0, "GET /man/site/1/2/ HTTP/1.1", "1.1.1.1, 10.1.2.3")
    assert r.logged_at == datetime.datetime(2025, 3, 1, 0, 0, 7)


def test_scan_prunes_days_and_types(spark, odd, tmp_path):
    events = spark.read.parquet(os.path.join(odd, "ad_event.parquet"))
    at = F.timestamp_millis("at_ms")
    lake = events.select(
        F.concat_ws("\t", "src_file", F.col("line_no").cast("string")).alias("value"),
        F.date_format(at, "yyyy").alias("year"),
        F.date_format(at, "MM").alias("month"),
        F.date_format(at, "dd").alias("day"),
        F.date_format(at, "HH").alias("hour"),
        F.when(F.col("event") == "click", F.lit("click")).otherwise(F.lit("impression")).alias("type"),
    )
    root = str(tmp_path / "lake")
    lake.write.partitionBy("year", "month", "day", "hour", "type").option("compression", "gzip").text(root)
    start, end = datetime.date(2025, 3, 10), datetime.date(2025, 3, 12)
    got = logs.scan_logs(spark, root, start, end, ["click"])
    want = events.filter(
        (F.col("event") == "click") & F.to_date(F.timestamp_millis("at_ms")).between(F.lit(start), F.lit(end))
    )
    assert got.count() == want.count() > 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "type" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_audience_files_feed_and_list(spark, tmp_path):
    # made-up partner files: a segment feed and a plain cookie list
    (tmp_path / "feed.txt").write_text("AQAAfwDEoxJXLD0bCgUEAw==\t101, 102,\n\nbad\n")
    (tmp_path / "list.txt").write_text(" AQAAfwDEoxJXLD0bCgUEAw== \n\n")
    feed = logs.read_audience_files(spark, str(tmp_path / "feed.txt"), "feed").collect()
    assert [(r.cookie, r.segments) for r in feed] == [("AQAAfwDEoxJXLD0bCgUEAw==", "101, 102,"), ("bad", "")]
    cookies = logs.read_audience_files(spark, str(tmp_path / "list.txt"), "list").collect()
    assert [r.cookie for r in cookies] == ["AQAAfwDEoxJXLD0bCgUEAw=="]


def test_quarantine_reasons_on_bad_lines(spark, odd):
    from pixelflow.sources import lake

    hits = spark.read.parquet(os.path.join(odd, "site_hit.parquet")).limit(4).toPandas()
    # made-up damage: a short uid, a non-numeric client, a time without an offset, and a good one
    hits.loc[0, "uid_got"] = "ruid=ABC"
    hits.loc[1, "client"] = "x1"
    hits.loc[2, "time_iso"] = "2025-03-01T00:16:40"
    for good in ("2025-03-01T00:16:40Z", "2025-03-01T00:16:40+0500", "2025-03-01T00:16:40.123+05:00"):
        hits.loc[3, "time_iso"] = good
        got = lake.quarantine_input(spark.createDataFrame(hits)).collect()
        assert sorted(r.reason for r in got) == ["bad_client", "bad_time", "bad_uid"]
