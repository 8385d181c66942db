"""Reports from raw text logs: field escapes, pruned folders, bad lines, and arms ordered by file and line."""

import gzip
import os
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from pixelflow.functions.fields import escape_field, unescape_field
from pixelflow.operators import bidder_logs as bid
from pixelflow.operators import experiments as ex
from pixelflow.plans import reports as rep
from pixelflow.sources import logs

ODD_TEXTS = ["a\tb", "a\nb\r", "\\", "\\\\t", "\\t\\\\\t", "\0\\0", "", "-", "é\\n\n", "\\\\\\", None]


def test_escaped_fields_come_back_and_split_nothing(spark):
    rows = spark.createDataFrame([(t,) for t in ODD_TEXTS], "t string").withColumn("e", escape_field("t"))
    for row in rows.withColumn("back", unescape_field("e")).collect():
        assert row.back == row.t and not set("\t\n\r\0") & set(row.e or "")


def site_lines(spark):
    """Made-up hits of three days; two of a user in other letter case, one without a user."""
    rows = [
        ("ruid=ab", "-", 1_740_787_200_000, "s:1", "a\tb\\", date(2025, 3, 1), 3),
        ("ruid=AB", "-", 1_740_787_200_001, "s:1", "\n", date(2025, 3, 1), 4),
        ("-", "ruid=cd", 1_740_873_599_999, "s:1", "-", date(2025, 3, 2), 0),
        ("-", "-", 1_740_873_600_000, "s:1", None, date(2025, 3, 2), 0),
        ("ruid=ab", "-", 1_740_873_600_000, "-", "x", date(2025, 3, 3), 23),
    ]
    hits = spark.createDataFrame(rows, "uid_got string, uid_set string, at_ms long, segment string, referer string, day date, hour int")
    line = logs.log_line(hits.columns, logs.SITE_HIT, logs.SITE_HIT_FIELDS, logs.SITE_HIT_MARKERS)
    return hits, hits.select(line.alias("value"), "day", "hour", F.lit("site").alias("type"))


def test_site_log_reach_reads_only_the_folders_of_the_chosen_days(spark, tmp_path):
    hits, lines = site_lines(spark)
    bad = spark.createDataFrame([("cut\tshort", date(2025, 3, 1), 3, "site"), ("other", date(2025, 3, 1), 3, "sync")], lines.schema)
    root = str(tmp_path / "logs")
    logs.write_log_files(lines.unionByName(bad), root)
    all_days = [("s:1", date(2025, 3, 1), 3, 2), ("s:1", date(2025, 3, 2), 1, 0)]
    assert sorted(map(tuple, rep.site_log_reach(spark, root).collect())) == all_days

    typed, unreadable = logs.typed_log_lines(logs.scan_logs(spark, root, None, None, ["site"]), logs.SITE_HIT, 47, ["src_path"], ["at_ms"])
    assert {r.referer for r in typed.collect()} == {"a\tb\\", "\n", "-", "x"}
    assert [(r.value, r.reason, "day=01" in r.src_path) for r in unreadable.collect()] == [("cut\tshort", "field_count", True)]

    # a file of another day that can't even be opened shows that its folder isn't read
    broken = tmp_path / "logs/year=2025/month=03/day=03/hour=23/type=site/broken.txt.gz"
    broken.write_bytes(gzip.compress(os.urandom(9000))[:4000])
    assert sorted(map(tuple, rep.site_log_reach(spark, root, date(2025, 3, 2), date(2025, 3, 2)).collect())) == [
        ("s:1", date(2025, 3, 1), 1, 1), ("s:1", date(2025, 3, 2), 1, 0)
    ]


def _path(kind, day=1, node="n1"):
    return f"year=2025/month=03/day={day:02}/hour=00/type={kind}/{node}.gz"


def _assigned(at, uid, level, entity, arm):
    return "\t".join(["id", str(at), "-", "-", uid, level, entity, arm])


def _won(strategy, price, uid):
    fields = ["-"] * 34
    fields[5], fields[8], fields[32] = strategy, price, uid
    return "\t".join(fields)


def test_bidder_lines_are_split_ordered_and_screened(spark):
    # made-up records; u1 gets both arms at one time, and its file and line decide which came first
    a, w = _path(bid.ASSIGNMENT), _path(bid.WIN)
    good = [
        (_path(bid.ASSIGNMENT, node="n2"), 0, _assigned(5, "u1", "TS", "s1", "T")),
        (a, 10, _assigned(5, "u1", "TS", "s1", "N")),
        (a, 9, _assigned(5, "u2", "C", "c1", "T")),
        (a, 9, _assigned(5, "u2", "C", "c1", "T")),
        (w, 0, _won("s1", "0.5", "u2")),
        (w, 1, _won("s1", "0.25", "u1")),
        (w, 2, _won("s1", "0", "u1")),
    ]
    bad = {
        (a, 20): (_assigned("5x", "u", "C", "c", "T"), "bad_time"),
        (a, 21): (_assigned(5, "u", "S", "c", "T"), "bad_level"),
        (a, 22): (_assigned(5, "u", "C", "c", "t"), "bad_arm"),
        (a, 23): (_assigned(5, "u", "TS", "s9", "T"), "unknown_strategy"),
        (a, 24): ("id\t5\t-\t-\tu\tC\tc", "missing_field"),
        (w, 20): (_won("s1", "n/a", "u"), "bad_price"),
        (w, 21): (_won("s9", "1", "u"), "unknown_strategy"),
        (w, 22): (_won("s1", "1", "u")[:40], "missing_field"),
    }
    later = [(_path(bid.WIN, day=2), 0, _won("s1", "9", "u1")), (_path("access"), 0, "x")]
    rows = good + [(*key, line) for key, (line, _) in bad.items()] + later
    raw = spark.createDataFrame(rows, "log_path string, line_no long, line string")
    hierarchy = spark.createDataFrame([("s1", "c1")], "strategy_id string, campaign_id string")
    records = bid.bidder_records(bid.lines_between(raw, date(2025, 3, 1), date(2025, 3, 1)), hierarchy).cache()
    assert {(r.log_path, r.line_no): r.reason for r in records.filter("reason IS NOT NULL").collect()} == {k: r for k, (_, r) in bad.items()}
    assignments, wins = bid.assignments_and_wins(records)
    arms = ex.all_arms(assignments, hierarchy)
    assert {(r.entity_id, r.uid, r.arm) for r in arms.collect()} == {("s1", "u1", "N"), ("s1", "u1", "T"), ("c1", "u2", "T")}
    report = {r.entity_id: tuple(r)[2:] for r in bid.arm_report(arms, wins, hierarchy).collect()}
    assert report == {"s1": (1, 0, 0, 1, Decimal("0.25")), "c1": (1, 0, 0, 1, Decimal("0.5"))}
