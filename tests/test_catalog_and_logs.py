"""Catalog-driven collection and text-log readers on small rows built here.

The hits, catalog rows and log lines below are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F
from pixelflow.operators import segments as seg
from pixelflow.sources import logs

HIT_COLS = (
    "src_file string, line_no long, uid_got string, uid_set string, uid_reset string, at_ms long, "
    "client string, collection string, path string, time_iso string, referer string, user_agent string, "
    "ip string, a1 string, a2 string, host string, segment string"
)
U1 = "ruid=0100007F5712A3C40A1B2C3D02030405"
U2 = "ruid=AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAA"


@pytest.fixture
def hits(spark):
    rows = [
        ("f", 0, U1, "-", "-", 1_000_000, "10", "1", "/man/site/10/1/", "2025-03-01T00:16:40+00:00", "https://r.test/", "UA", "10.0.0.1", "x1", "-", "px.adsnet.test", "s:fp:1"),
        ("f", 1, "-", U2, "-", 2_000_000, "10", "1", "/man/site/10/1/", "2025-03-01T00:33:20+00:00", "-", "UA2", "10.0.1.9, 1.1.1.1", "-", "y2", "px.adsnet.test", "s:fp:1"),
        ("f", 2, U1, "-", "-", 3_000_000, "10", "2", "/man/site/10/2/", "2025-03-01T00:50:00+00:00", "-", "UA", "10.0.0.1", "-", "-", "px.adsnet.test", "-"),
        ("f", 3, U1, "-", "-", 4_000_000, "11", "1", "/man/site/11/1/", "2025-03-01T01:06:40+00:00", "-", "UA", "junk", "-", "-", "px.adsnet.test", "-"),
    ]
    return spark.createDataFrame(rows, HIT_COLS)


def test_retarget_routes_fix_the_segment(spark, hits):
    routes = spark.createDataFrame([("/man/site/10/1/", "rt:fp:1"), ("/man/site/10/2/", "rt:fp:1")], "path string, segment string")
    got = {(r.segment, r.uid): r.last_seen for r in seg.retarget_segments(hits, routes).collect()}
    assert got == {("rt:fp:1", U1.split("=")[1]): 3_000, ("rt:fp:1", U2.split("=")[1]): 2_000}


def test_viewability_splits_right_and_bottom(spark):
    fields = [U1, "-", "-", "2025-03-01T00:00:00+00:00", "1740787200000", "X1"] + ["-"] * 13 + ["openvv", "i1", "c1", "cr1", "10", "20", "30\\40", "0", "300", "250", "1280", "720", "view", "1", "1", "0", "1", "https://p.test/", "-", "-"]
    lines = spark.createDataFrame([("\t".join(fields),), ("too\tshort",)], "value string")
    rows = logs.read_viewability(lines).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.iid, r.top, r.left, r.right, r.bottom, r.at_ms) == ("i1", 10.0, 20.0, 30.0, 40.0, 1_740_787_200_000)
    assert logs.short_lines(lines, logs.VIEWABILITY_FIELDS).count() == 1


def test_legacy_shapes_align_to_hit_columns(spark):
    prefix = [U1, "-", "-", "2025-03-01T00:00:00+00:00", "5", "X1", "d", "o", "-", "c", "US", "1.5", "2.5", "r", "https", "-", "UA", "1.1.1.1", "0.1"]
    unmarked = prefix[:5] + prefix[6:]
    lines = [
        ("A", "\t".join(prefix + ["h", "22", "50", "m", "M1"])),
        ("C", "\t".join(prefix + ["h", "m", "M1", "22", "51", "m", "M1"])),
        ("D", "\t".join(unmarked + ["14", "52", "ref"])),
    ]
    out = logs.read_legacy_hits(spark.createDataFrame(lines, "shape string, value string"))
    got = {r.shape: (r.client, r.collection, r.at_ms, r.request_time) for r in out.collect()}
    assert got == {"A": ("22", "50", 5, 0.1), "C": ("22", "51", 5, 0.1), "D": ("14", "52", 5, 0.1)}
    assert "cookies" in out.columns and "age" in out.columns
    assert out.filter(F.col("shape") == "D").select("host").first().host is None
