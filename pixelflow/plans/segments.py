"""Segment membership jobs over the hit and ad-event logs of a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelflow.operators import segments as seg
from pixelflow.plans.common import AS_OF, membership
from pixelflow.plans.experiments import COOKIE_UID_SQL
from pixelflow.sources.state import snapshot
from pixelflow.sources.tables import read_table

# The requested segments of the size report: `<id>:fp:<owner>` for ids 1000-1019, owners 1-30.
SIZE_SEGMENTS = tuple(f"{i}:fp:{o}" for i in range(1000, 1020) for o in range(1, 31)) + ("1007:fp:3",)
PANEL_SEGMENTS = (
    "1000:fp:1",
    "1001:fp:1",
    "1002:fp:2",
    "1003:fp:5",
    "1004:fp:4",
    "1005:fp:7",
    "1006:fp:1",
    "1007:fp:3",
    "1008:fp:9",
)
PANEL_SIZE = 100


def segment_membership(spark: SparkSession, root: str) -> DataFrame:
    return membership(spark, root)


def filter_canonical_host(spark: SparkSession, root: str) -> DataFrame:
    hits = read_table(spark, root, "site_hit")
    return seg.filter_canonical_host(hits).select("src_file", "line_no", "host", "at_ms", "segment")


def active_members(spark: SparkSession, root: str, seconds: int = seg.HOUR, as_of: int = AS_OF) -> DataFrame:
    return seg.active_members(membership(spark, root), as_of, seconds)


def segment_freshness(spark: SparkSession, root: str, seconds: int = seg.WEEK, as_of: int = AS_OF) -> DataFrame:
    return seg.segment_freshness(membership(spark, root), as_of, seconds)


def expire_members(spark: SparkSession, root: str, seconds: int = seg.WEEK, as_of: int = AS_OF) -> DataFrame:
    """Writes the expired membership as a new snapshot; the one read is left untouched."""
    current = snapshot(membership(spark, root), "membership")
    return snapshot(seg.expire_members(current, as_of, seconds), "membership")


def archive_members(spark: SparkSession, root: str, prior: DataFrame | None = None, as_of: int = AS_OF) -> DataFrame:
    """Upserts the last hour's members into the archive and writes the archive snapshot."""
    active = seg.active_members(membership(spark, root), as_of, seg.HOUR)
    return snapshot(seg.archive_members(prior, active, as_of), "archive")


def user_segment_sets(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    return seg.user_segment_sets(seg.active_members(membership(spark, root), as_of, seg.MONTH))


def flag_repeat_visits(spark: SparkSession, root: str) -> DataFrame:
    return seg.flag_repeat_visits(read_table(spark, root, "site_hit"))


def event_segments(spark: SparkSession, root: str) -> DataFrame:
    return seg.event_segments(read_table(spark, root, "ad_event"))


def pixel_recency(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    return seg.pixel_recency(read_table(spark, root, "site_hit"), as_of)


def segment_sizes(spark: SparkSession, root: str, segments=SIZE_SEGMENTS) -> DataFrame:
    return seg.segment_sizes(membership(spark, root), segments)


def audience_overlap(spark: SparkSession, root: str, exchange: str = "adx") -> DataFrame:
    """Overlap of one exchange's bid-request cookies with every site segment."""
    bids = read_table(spark, root, "bid_request").filter(F.col("exchange") == F.lit(exchange))
    return seg.audience_overlap(bids, membership(spark, root))


def sample_panel(spark: SparkSession, root: str, segments=PANEL_SEGMENTS, n: int = PANEL_SIZE, seed: int = 0) -> DataFrame:
    return seg.sample_panel(membership(spark, root), segments, n, seed)


def segment_affinity(spark: SparkSession, root: str) -> DataFrame:
    """How many users every two segments share, and how alike they are."""
    return seg.segment_affinity(membership(spark, root))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the log tables registered as views under their own names.

_HIT_UID = "upper(regexp_replace(CASE WHEN uid_got <> '-' THEN uid_got ELSE nullif(uid_set, '-') END, '^ruid=', ''))"

# First and last whole second per (segment, uid) on the canonical host.
SEGMENT_MEMBERSHIP_SQL = f"""
SELECT segment, {_HIT_UID} AS uid, min(floor(at_ms / 1000))::BIGINT AS first_seen,
       max(floor(at_ms / 1000))::BIGINT AS last_seen
FROM site_hit WHERE host = 'px.adsnet.test' AND segment <> '-' AND {_HIT_UID} IS NOT NULL
GROUP BY ALL
"""

# Members last seen within the trailing hour that ends at the job time.
ACTIVE_MEMBERS_SQL = f"""
SELECT segment, uid, last_seen FROM ({SEGMENT_MEMBERSHIP_SQL})
WHERE last_seen BETWEEN {AS_OF} - {seg.HOUR} AND {AS_OF}
"""

# Members, old and current rows per segment at a cutoff one week before the job time.
SEGMENT_FRESHNESS_SQL = f"""
SELECT segment, count(*)::BIGINT AS members,
       count(*) FILTER (WHERE last_seen <= {AS_OF} - {seg.WEEK})::BIGINT AS old,
       count(*) FILTER (WHERE last_seen >= {AS_OF} - {seg.WEEK})::BIGINT AS current
FROM ({SEGMENT_MEMBERSHIP_SQL}) GROUP BY segment
"""

# Membership without rows last seen at or before the cutoff.
EXPIRE_MEMBERS_SQL = f"""
SELECT * FROM ({SEGMENT_MEMBERSHIP_SQL}) WHERE last_seen > {AS_OF} - {seg.WEEK}
"""

# Each user's sorted set of segments active in the trailing 30 days.
USER_SEGMENT_SETS_SQL = f"""
SELECT uid, list_sort(list(DISTINCT segment)) AS segments FROM ({SEGMENT_MEMBERSHIP_SQL})
WHERE last_seen BETWEEN {AS_OF} - {seg.MONTH} AND {AS_OF} GROUP BY uid
"""

_SIZE_LIST = ", ".join(f"('{s}')" for s in dict.fromkeys(SIZE_SEGMENTS))

# Users in each requested segment, zero when it has none.
SEGMENT_SIZES_SQL = f"""
SELECT r.segment, count(m.uid)::BIGINT AS users
FROM (VALUES {_SIZE_LIST}) r(segment) LEFT JOIN ({SEGMENT_MEMBERSHIP_SQL}) m ON m.segment = r.segment
GROUP BY r.segment
"""

# First and last whole second per ad-event segment and uid.
EVENT_SEGMENTS_SQL = f"""
SELECT CASE WHEN cid <> '-' THEN event || ':sp:ts=' || cid ELSE event || ':sp:all' END AS segment,
       {_HIT_UID} AS uid, min(floor(at_ms / 1000))::BIGINT AS first_seen,
       max(floor(at_ms / 1000))::BIGINT AS last_seen
FROM ad_event WHERE {_HIT_UID} IS NOT NULL
GROUP BY ALL
"""

# Hit rows on the canonical host, repeats kept.
FILTER_CANONICAL_HOST_SQL = f"""
SELECT src_file, line_no, host, at_ms, segment FROM site_hit WHERE host = '{seg.CANONICAL_HOST}'
"""

# Last firing per uid and pixel, kept within 30 days of the job time.
PIXEL_RECENCY_SQL = f"""
SELECT {_HIT_UID} AS uid, pixel_id, max(floor(at_ms / 1000))::BIGINT AS last_fired
FROM site_hit WHERE pixel_id <> '-' AND {_HIT_UID} IS NOT NULL
GROUP BY ALL HAVING max(floor(at_ms / 1000)) >= {AS_OF} - {seg.MONTH}
"""

# The archive after one hourly upsert into an empty archive: active members at the job time.
ARCHIVE_MEMBERS_SQL = f"SELECT segment, uid, {AS_OF}::BIGINT AS archived_at FROM ({ACTIVE_MEMBERS_SQL})"

# Each canonical-host segment hit with its user's first-seen second and whether it repeats.
FLAG_REPEAT_VISITS_SQL = f"""
WITH h AS (
  SELECT DISTINCT src_file, line_no, segment, {_HIT_UID} AS uid, at_ms FROM site_hit
  WHERE host = '{seg.CANONICAL_HOST}' AND segment <> '-' AND {_HIT_UID} IS NOT NULL
)
SELECT src_file, line_no, segment, uid,
       (min(floor(at_ms / 1000)) OVER (PARTITION BY segment, uid))::BIGINT AS first_seen,
       row_number() OVER (PARTITION BY segment, uid ORDER BY at_ms, src_file, line_no) > 1 AS is_repeat
FROM h
"""

_PANEL_LIST = ", ".join(f"'{s}'" for s in PANEL_SEGMENTS)

# The first 100 members of each panel segment by md5 of `0:<segment>:<uid>`, ties by uid.
SAMPLE_PANEL_SQL = f"""
WITH r AS (
  SELECT segment, uid,
         row_number() OVER (PARTITION BY segment ORDER BY md5('0:' || segment || ':' || uid), uid) AS rn
  FROM ({SEGMENT_MEMBERSHIP_SQL}) WHERE segment IN ({_PANEL_LIST})
)
SELECT segment, uid FROM r WHERE rn <= {PANEL_SIZE}
"""

# Valid users of the adx bid-request cookie list and their overlap with each segment.
AUDIENCE_OVERLAP_SQL = f"""
WITH d AS (
  SELECT cookie, {COOKIE_UID_SQL.format(c="cookie")} AS uid
  FROM (SELECT DISTINCT cookie FROM bid_request WHERE exchange = 'adx')
), users AS (SELECT DISTINCT uid FROM d WHERE uid IS NOT NULL)
SELECT NULL::VARCHAR AS segment, NULL::BIGINT AS users, (SELECT count(*) FROM users)::BIGINT AS list_users,
       (SELECT count(*) FROM d WHERE uid IS NULL)::BIGINT AS rejects
UNION ALL
SELECT m.segment, count(*)::BIGINT, NULL::BIGINT, NULL::BIGINT
FROM ({SEGMENT_MEMBERSHIP_SQL}) m JOIN users u ON u.uid = m.uid GROUP BY m.segment
"""

# Members of every two segments joined user by user.
SEGMENT_AFFINITY_SQL = f"""
WITH m AS (SELECT DISTINCT segment, uid FROM ({SEGMENT_MEMBERSHIP_SQL})), n AS (SELECT segment, count(*) AS users FROM m GROUP BY ALL)
SELECT a.segment AS segment_a, b.segment AS segment_b, na.users AS users_a, nb.users AS users_b, count(*) AS common,
       count(*) / (na.users + nb.users - count(*)) AS jaccard
FROM m a JOIN m b ON b.uid = a.uid AND b.segment > a.segment JOIN n na ON na.segment = a.segment JOIN n nb ON nb.segment = b.segment
GROUP BY a.segment, b.segment, na.users, nb.users
"""
