"""Reports over raw requests and conversions, on small made-up rows and against plain SQL."""

import glob
import math
import os

import duckdb
import pytest

from pixelflow.operators import web_requests as web
from pixelflow.plans import reports as rep

ACCESS = "year=2025/month=03/day=01/hour=00/type=access/n1.gz"


def _line(request, status=200, time="01/Mar/2025:00:30:00 +0100"):
    return f'10.0.0.1 - - [{time}] "{request}" {status} 10 "-" "agent \\x22x\\x22" "-"'


@pytest.fixture(scope="module")
def requests(spark):
    """Made-up access lines, one twice, and two that fit no layout."""
    targets = [
        "/man/adx/?a1=&a1=5&a2=x%20y",
        "/man/evt/",
        "/MAN/Site/7/3/s%3A1/P9/?a2",
        "/man/xchout/12/",
        "/man/impression/?xa1=1&a1=2",
        "/man/Impression/",
        "/man/adx",
    ]
    lines = [_line(f"GET {t} HTTP/1.1") for t in targets]
    lines += [_line("junk", 400), _line("GET / HTTP/1.1", time="01/Foo/2025:00:30:00 +0100"), "10.0.0.1 - "]
    rows = [(ACCESS, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame([*rows, rows[0]], "log_path string, line_no long, line string")


def test_requests_are_typed_once_and_bad_lines_set_aside(requests):
    typed, bad = web.access_requests(requests)
    rows = {r.line_no: r for r in typed.collect()}
    assert typed.count() == len(rows) == 8
    assert sorted(r.line_no for r in bad.collect()) == [8, 9]
    assert (rows[7].method, rows[7].target, rows[7].status) == (None, None, 400)
    assert (rows[1].node, rows[1].method, rows[1].referer, rows[1].user_agent) == ("n1", "GET", None, r"agent \x22x\x22")


def test_first_fitting_rule_routes_a_request(requests):
    routed = web.route_requests(web.access_requests(requests)[0])
    names = ["tenant", "log_table", "client", "collection", "segment", "pixel_id", "a1", "a2"]
    got = {r.line_no: tuple(r[n] for n in names) for r in routed.collect()}
    nothing = (None,) * 8
    assert got == {
        0: ("man", "adx", None, None, None, None, None, "x%20y"),
        1: ("man", "ias", None, None, None, None, None, None),
        2: ("7", "3", "7", "3", "s:1", "P9", None, None),
        3: ("man", "xchout", None, None, None, "12", None, None),
        4: ("man", "impression", None, None, None, None, "2", None),
        5: nothing,
        6: nothing,
        7: nothing,
    }
    hours = {(r.hour_start, r.log_table): (r.requests, r.errors, r.bytes, r.clients) for r in web.traffic(routed).collect()}
    assert hours[(1_740_783_600, None)] == (3, 1, 30, 1)
    assert sum(n for n, *_ in hours.values()) == 8


def test_conversion_lift_matches_counts_and_formula(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    want = {r[0]: r[1:] for r in con.execute(rep.EXPERIMENT_CONVERTERS_SQL).fetchall()}
    got = rep.experiment_conversion_report(spark, root).collect()
    assert {r.campaign_id: tuple(r)[1:5] for r in got} == want
    for r in got:
        n, m, a, b = tuple(r)[1:5]
        assert (r.lift is None) == (not n or not b)
        if n and m and 0 < a + b < n + m:
            p = (a + b) / (n + m)
            assert math.isclose(r.z, (a / n - b / m) / math.sqrt(p * (1 - p) * (1 / n + 1 / m)), abs_tol=1e-12)
        else:
            assert r.z is None
