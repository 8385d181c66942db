"""Hits as a client catalog defines them, on small made-up rows."""

from pyspark.sql import functions as F
from pixelflow.operators import web_requests

CATALOG = """definition_id long, client_id string, client_name string, collection string, name string, http_code long,
attributes array<struct<code:string,order_index:long>>, routes array<struct<path:string,segment:string,conversion_id:string>>"""


def _catalog(spark):
    attributes = [("b c", 2), ("path", 2), (None, 2), ("time_local", 1), ("path", 3), ("at_ms", 4)]
    routes = [("/a/", "s1", None), ("/a/", None, "v1"), ("/A/", None, "v2"), ("/a/", None, "v1"), ("/b", None, "v3")]
    rows = [
        (7, "1", "Ann & Co.", "3", "Thank-You é", None, attributes, routes),
        (8, "1", "Ann & Co.", "4", "x", 404, [], []),
        (9, "2", None, "3", "x", 200, [], []),
        (10, "1", "Ann & Co.", "5", "Empty", 204, [], []),
    ]
    return spark.createDataFrame(rows, CATALOG)


def _hits(spark):
    hits = [("1", "3", "/a/"), ("1", "4", "-"), ("2", "3", "/A/"), ("1", "5", "/b"), ("3", "3", "/a"), ("1", "3", "a\tb\\\n")]
    rows = [("f", i, client, collection, path, "2025-03-01T00:00:00Z", "ruid=x", "-", "-", 5) for i, (client, collection, path) in enumerate(hits)]
    columns = "src_file string, line_no long, client string, collection string, path string, time_iso string, uid_got string, uid_set string, uid_reset string, at_ms long"
    return spark.createDataFrame([*rows, rows[0]], columns)


def test_optout_lines_may_hold_commas(spark):
    # made-up opt-out lines: one with commas inside its fields, one cut short
    fields = ["1.2.3.4", "now", "ruid=a", "-", *["x, y"] * 14]
    whole = ",".join(f'"{field}"' for field in fields)
    path = "year=2025/month=03/day=01/hour=00/type=optout/n1.gz"
    raw = spark.createDataFrame([(path, 0, whole), (path, 0, whole), (path, 1, whole[:60])], "log_path string, line_no long, line string")
    named, unreadable = web_requests.quoted_optouts(raw)
    assert [r.uid_got for r in named.collect()] == ["ruid=a"]
    assert unreadable.select(F.col("line_no")).collect()[0][0] == 1
