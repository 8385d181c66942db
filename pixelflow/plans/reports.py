"""Reports over web traffic, conversions, delivery and ID sync, and the retargeting refresh."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from pixelflow.functions.fields import epoch_seconds
from pixelflow.functions.ids import hit_uid
from pixelflow.operators import bidder_logs as bid
from pixelflow.operators import experiments as ex
from pixelflow.operators import outcomes as oc
from pixelflow.operators import segments as seg
from pixelflow.operators import web_requests as web
from pixelflow.operators.sync import MATCH_LIFETIME_S
from pixelflow.plans.common import any_host_membership
from pixelflow.plans.experiments import ARM_USERS_CTE, ARMS_CTE, arms_table
from pixelflow.plans.sync import VALIDATED_MATCHES_CTE
from pixelflow.sources import logs
from pixelflow.sources.state import quarantine, snapshot
from pixelflow.sources.tables import read_table


def access_log_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests of the raw access logs; unreadable lines go to quarantine."""
    requests, unreadable = web.access_requests(read_table(spark, root, "raw_log"))
    quarantine(unreadable, "access_log")
    return requests


def route_requests(spark: SparkSession, root: str) -> DataFrame:
    """The tenant, log table and path fields of every request."""
    routed = web.route_requests(access_log_table(spark, root))
    return routed.select(
        "log_path", "line_no", "tenant", "log_table", "client", "collection", "segment", "pixel_id", "a1", "a2"
    )


def traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly requests, errors, bytes and clients per tenant and log table."""
    return web.traffic(web.route_requests(access_log_table(spark, root)))


def conversion_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every conversion with the ad touch it is credited to."""
    return oc.attribute_conversions(*(read_table(spark, root, name) for name in ("conversion", "ad_event", "hierarchy")))


def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between auctions won and impressions tracked."""
    return oc.reconcile_delivery(read_table(spark, root, "win"), read_table(spark, root, "ad_event"))


def experiment_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether test users of a campaign converted more often than its control users."""
    return oc.conversion_lift(arms_table(spark, root), read_table(spark, root, "conversion"))


def sync_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily sync requests and the share of their users whom a partner can recognise."""
    return oc.sync_coverage(*(read_table(spark, root, name) for name in ("sync_request", "inbound_sync", "sync_response")))


def cohort_segment_report(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of experiment cells within every segment."""
    return oc.cohort_cells(arms_table(spark, root), read_table(spark, root, "hierarchy"), any_host_membership(spark, root))


def retargeting_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Audiences of the catalog's routes from site visits, without users who opted out."""
    optouts, unreadable = web.quoted_optouts(read_table(spark, root, "raw_log"))
    quarantine(unreadable, "optout_log")
    routes = read_table(spark, root, "collection_catalog").select(inline("routes")).filter("segment IS NOT NULL")
    hits = seg.filter_canonical_host(read_table(spark, root, "site_hit")).select(
        "path", hit_uid().alias("uid"), epoch_seconds("at_ms").alias("first_seen"), epoch_seconds("at_ms").alias("last_seen")
    )
    visits = hits.filter("uid IS NOT NULL").join(routes.select("path", "segment").distinct(), "path")
    return seg.fold_membership(visits).join(optouts.select(hit_uid().alias("uid")).distinct(), "uid", "left_anti").select(
        "segment", "uid", "first_seen", "last_seen"
    )


def site_log_reach(spark: SparkSession, log_root: str, first_day: date | None = None, last_day: date | None = None) -> DataFrame:
    """Hits and distinct users per segment and UTC day, from the site-log text files of a day range.

    The days are those of the log folders, both included; lines that can't be typed go to quarantine.
    """
    lines = logs.scan_logs(spark, log_root, first_day, last_day, ["site"])
    hits, unreadable = logs.typed_log_lines(lines, logs.SITE_HIT, logs.SITE_HIT_FIELDS, ["src_path"], ["at_ms"])
    quarantine(unreadable, "site_log")
    return seg.segment_reach(hits)


def raw_log_experiment_report(
    spark: SparkSession, root: str, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Arm sizes, impressions and spend of every campaign and strategy, from the bidders' log files
    of a day range, both days included. Writes the arms table; bad lines go to quarantine."""
    hierarchy = read_table(spark, root, "hierarchy")
    lines = bid.lines_between(read_table(spark, root, "raw_log"), first_day, last_day)
    records = snapshot(bid.bidder_records(lines, hierarchy), "bidder_records")
    quarantine(records.filter("reason IS NOT NULL").select("log_path", "line_no", "reason"), "bidder_log")
    assignments, wins = bid.assignments_and_wins(records)
    arms = snapshot(ex.all_arms(assignments, hierarchy), "arms")
    return bid.arm_report(arms, wins, hierarchy)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the log tables registered as views under their own names.

_HIT_UID = "upper(regexp_replace(CASE WHEN uid_got <> '-' THEN uid_got ELSE nullif(uid_set, '-') END, '^ruid=', ''))"
_SYNC_UID = "upper(regexp_replace(CASE WHEN uid_set <> '-' THEN uid_set ELSE nullif(uid_got, '-') END, '^ruid=', ''))"
_UTC_DAY = "make_timestamp(at_ms * 1000)::DATE"
_CONVERSION = """converted AS (
  SELECT DISTINCT conv_id, nullif(campaign_id, '-') AS campaign_id, epoch_ms(time_iso::TIMESTAMPTZ) AS t,
         upper(nullif(list_filter(string_split(cookies, '; '), lambda x: starts_with(x, 'ruid='))[-1][6:], '')) AS uid
  FROM conversion
)"""

# The latest touch of every conversion, by comparing it with all touches of its user and campaign.
CONVERSION_ATTRIBUTION_SQL = f"""
WITH {_CONVERSION}, touches AS (
  SELECT DISTINCT {_HIT_UID} AS uid, h.campaign_id, cid, event, at_ms
  FROM ad_event JOIN hierarchy h ON h.strategy_id = cid WHERE event IN ('impression', 'click')
), ranked AS (
  SELECT c.conv_id, c.campaign_id, c.uid, event, cid, at_ms,
         row_number() OVER (PARTITION BY c.conv_id ORDER BY at_ms DESC NULLS LAST, event, cid DESC) AS n
  FROM converted c LEFT JOIN touches t ON t.uid = c.uid AND t.campaign_id = c.campaign_id AND t.at_ms <= c.t
)
SELECT conv_id, campaign_id, uid, event AS touch, cid AS strategy_id, at_ms AS touched_at FROM ranked WHERE n = 1
"""

# Auctions won and impressions tracked, counted apart and joined.
DELIVERY_RECONCILIATION_SQL = f"""
WITH w AS (
  SELECT nullif(strategy_id, '-') AS s, {_UTC_DAY} AS d, count(*) AS won, sum(coalesce(price, 0)) AS spend
  FROM (SELECT DISTINCT auction_id, strategy_id, at_ms, price FROM win) GROUP BY ALL
), e AS (
  SELECT nullif(cid, '-') AS s, {_UTC_DAY} AS d, count(*) AS tracked
  FROM (SELECT DISTINCT src_file, line_no, cid, at_ms FROM ad_event WHERE event = 'impression') GROUP BY ALL
)
SELECT coalesce(w.s, e.s) AS strategy_id, coalesce(w.d, e.d) AS day, coalesce(won, 0)::BIGINT AS won,
       coalesce(spend, 0)::DECIMAL(38, 6) AS spend, coalesce(tracked, 0)::BIGINT AS tracked,
       (coalesce(won, 0) - coalesce(tracked, 0))::BIGINT AS gap
FROM w FULL JOIN e ON w.s IS NOT DISTINCT FROM e.s AND w.d = e.d
"""

# Test and control users of each campaign and how many of them converted there.
EXPERIMENT_CONVERTERS_SQL = f"""
WITH {ARMS_CTE}, {ARM_USERS_CTE}, {_CONVERSION}
SELECT entity_id AS campaign_id, count(*) FILTER (arm = 'T') AS test_users, count(*) FILTER (arm = 'C') AS control_users,
       count(*) FILTER (arm = 'T' AND bought) AS test_converters, count(*) FILTER (arm = 'C' AND bought) AS control_converters
FROM (SELECT *, EXISTS (SELECT 1 FROM converted c WHERE c.uid = u.uid AND c.campaign_id = u.entity_id) AS bought
      FROM dusers u WHERE level = 'C') GROUP BY ALL
"""

# Syncing users of each day against every single match response before its end.
SYNC_COVERAGE_REPORT_SQL = VALIDATED_MATCHES_CTE + f""", asked AS (
  SELECT {_UTC_DAY} AS day, {_SYNC_UID} AS uid, 1 AS o FROM sync_request
  UNION ALL SELECT {_UTC_DAY}, {_SYNC_UID}, 0 FROM inbound_sync
), users AS (
  SELECT day, uid, EXISTS (
    SELECT 1 FROM c WHERE c.status = 'ok' AND c.uid = a.uid AND c.at_ms / 1000 < epoch(a.day + 1)
                      AND floor(c.at_ms / 1000) + {MATCH_LIFETIME_S} >= epoch(a.day + 1)) AS live
  FROM (SELECT DISTINCT day, uid FROM asked WHERE uid IS NOT NULL) a
), per_day AS (SELECT day, count(*) AS users, count(*) FILTER (live) AS matched FROM users GROUP BY day)
SELECT a.day, count(*) FILTER (o = 1) AS requests_out, count(*) FILTER (o = 0) AS requests_in,
       coalesce(any_value(users), 0) AS users, coalesce(any_value(matched), 0) AS matched,
       any_value(matched) / any_value(users) AS coverage
FROM asked a LEFT JOIN per_day p ON p.day = a.day GROUP BY a.day
"""

# Every pair of cells that a user holds, in every segment of that user.
COHORT_SEGMENT_REPORT_SQL = f"""
WITH {ARMS_CTE}, {ARM_USERS_CTE}, members AS (
  SELECT DISTINCT segment, {_HIT_UID} AS uid FROM site_hit WHERE segment <> '-'
)
SELECT a.entity_id AS entity_a, b.level AS level_b, b.entity_id AS entity_b, a.arm AS arm_a, b.arm AS arm_b,
       segment, count(*) AS users
FROM dusers a JOIN dusers b ON b.uid = a.uid AND (b.level = 'C' OR b.entity_id > a.entity_id) JOIN members m ON m.uid = a.uid
WHERE a.level = 'TS' AND a.entity_id IN (SELECT strategy_id FROM hierarchy)
  AND b.entity_id IN (SELECT CASE b.level WHEN 'C' THEN campaign_id ELSE strategy_id END FROM hierarchy)
GROUP BY ALL
"""

# Visitors of each route's path, less everyone named in a whole opt-out line.
RETARGETING_REFRESH_SQL = rf"""
WITH routes AS (SELECT DISTINCT r.path, r.segment FROM (SELECT unnest(routes) AS r FROM collection_catalog) WHERE r.segment IS NOT NULL),
f AS (
  SELECT string_split(line, '","') AS f FROM raw_log WHERE log_path LIKE '%/type=optout/%' AND line LIKE '"%"'
), outs AS (
  SELECT {_HIT_UID} AS uid FROM (SELECT f[3] AS uid_got, f[4] AS uid_set FROM f WHERE len(f) = 18)
)
SELECT r.segment, {_HIT_UID} AS uid, min(at_ms // 1000) AS first_seen, max(at_ms // 1000) AS last_seen
FROM site_hit h JOIN routes r ON r.path = h.path
WHERE host = 'px.adsnet.test' AND {_HIT_UID} IS NOT NULL AND {_HIT_UID} NOT IN (SELECT uid FROM outs WHERE uid IS NOT NULL)
GROUP BY ALL
"""

# Arms, wins and spend of the bidders' log lines, each line split into its fields once.
RAW_LOG_EXPERIMENT_REPORT_SQL = f"""
WITH f AS (
  SELECT DISTINCT log_path, line_no, string_split(line, chr(9)) AS f, contains(log_path, '/type=win/') AS won
  FROM raw_log WHERE contains(log_path, '/type=win/') OR contains(log_path, '/type=abtestassignment/')
), assignment AS (
  SELECT row_number() OVER (ORDER BY log_path, line_no) AS seq, TRY_CAST(f[2] AS BIGINT) AS at_ms, f[5] AS uid, f[6] AS level,
         f[7] AS entity_id, f[8] AS arm
  FROM f WHERE NOT won AND len(f) >= 8 AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND f[7] NOT IN ('-', '')
           AND (f[6] = 'C' OR f[6] = 'TS' AND f[7] IN (SELECT strategy_id FROM hierarchy))
), {ARMS_CTE},
wins AS (
  SELECT f[6] AS strategy_id, TRY_CAST(f[9] AS DECIMAL(38, 6)) AS price, f[33] AS uid
  FROM f WHERE won AND len(f) >= 33 AND TRY_CAST(f[9] AS DECIMAL(38, 6)) <> 0
), spent AS (
  SELECT 'TS' AS level, strategy_id AS entity_id, uid, price FROM wins
  UNION ALL SELECT 'C', campaign_id, uid, price FROM wins JOIN hierarchy USING (strategy_id)
), paid AS (
  SELECT level, entity_id, count(*) AS impressions, sum(price) AS spend
  FROM spent s WHERE EXISTS (SELECT 1 FROM arms a WHERE a.level = s.level AND a.entity_id = s.entity_id AND a.uid = s.uid AND a.arm = 'T')
  GROUP BY ALL
)
SELECT a.level, a.entity_id, count(DISTINCT a.uid) FILTER (arm = 'T') AS test_users,
       count(DISTINCT a.uid) FILTER (arm = 'C') AS control_users, count(DISTINCT a.uid) FILTER (arm = 'dirty') AS dirty_users,
       coalesce(any_value(p.impressions), 0) AS impressions, coalesce(any_value(p.spend), 0)::DECIMAL(38, 6) AS spend
FROM arms a LEFT JOIN paid p ON p.level = a.level AND p.entity_id = a.entity_id GROUP BY a.level, a.entity_id
"""
