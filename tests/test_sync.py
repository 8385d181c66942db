"""Inbound sync classification on made-up requests and a made-up partner table."""

from pixelflow.operators import sync as sy


def test_inbound_outcomes_follow_the_first_failing_check(spark):
    rows = [
        ("-", "-", "3"),
        ("ruid=AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAA", "-", "-"),
        ("-", "ruid=BBBBBBBBBBBBBBBBBBBBBBBBBBBBBBBB", "42"),
        ("ruid=CCCCCCCCCCCCCCCCCCCCCCCCCCCCCCCC", "-", "3"),
        ("ruid=DDDDDDDDDDDDDDDDDDDDDDDDDDDDDDDD", "-", "3"),
    ]
    requests = spark.createDataFrame(rows, "uid_got string, uid_set string, pc string")
    partners = spark.createDataFrame([(3, "xchg")], "partner_code int, name string")
    got = {r.outcome: r.requests for r in sy.inbound_sync_outcomes(requests, partners).collect()}
    assert got == {"no_id": 1, "no_partner": 1, "unknown_partner": 1, "xchg": 2}
