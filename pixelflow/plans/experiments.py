"""Experiment jobs over the assignment, win and hit logs of a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelflow.operators import experiments as ex
from pixelflow.plans.common import AS_OF_MS, any_host_membership, membership
from pixelflow.sources.state import quarantine, snapshot
from pixelflow.sources.tables import read_table

MEASURED_SEGMENTS = ("1007:fp:3", "1000:fp:1", "1001:fp:1", "1003:fp:5")
TARGETING_SEGMENT = "1007:fp:3"
TRIPLE_MEASURED = ("1000:fp:1", "1001:fp:1", "1003:fp:5")
COHORT_STRATEGIES = ("52001", "52002")
SPLIT_SEGMENT = "1007:fp:3"


def _kept(spark: SparkSession, root: str) -> DataFrame:
    """Assignment records with a valid arm; the rest go to the quarantine."""
    kept, bad = ex.split_assignments(read_table(spark, root, "assignment"))
    quarantine(bad, "assignment")
    return kept


def arms_table(spark: SparkSession, root: str) -> DataFrame:
    """The materialised arms table (level, entity_id, uid, arm, at_ms)."""
    return snapshot(ex.all_arms(_kept(spark, root), read_table(spark, root, "hierarchy")), "arms")


def campaign_arms(spark: SparkSession, root: str) -> DataFrame:
    return ex.campaign_arms(_kept(spark, root))


def strategy_arms(spark: SparkSession, root: str) -> DataFrame:
    return ex.strategy_arms(_kept(spark, root), read_table(spark, root, "hierarchy"))


def stable_id_arms(spark: SparkSession, root: str) -> DataFrame:
    return ex.stable_id_arms(_kept(spark, root), read_table(spark, root, "hierarchy"))


def neutralize_fragile_ids(spark: SparkSession, root: str) -> DataFrame:
    return ex.neutralize_fragile_ids(arms_table(spark, root), AS_OF_MS)


def arm_sizes(spark: SparkSession, root: str) -> DataFrame:
    return ex.arm_sizes(arms_table(spark, root), read_table(spark, root, "hierarchy"))


def arm_segment_overlap(spark: SparkSession, root: str, segments=MEASURED_SEGMENTS) -> DataFrame:
    return ex.arm_segment_overlap(
        arms_table(spark, root), membership(spark, root), read_table(spark, root, "hierarchy"), segments
    )


def experiment_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: T and C users of every campaign and strategy reaching every site segment."""
    return ex.experiment_overlap(arms_table(spark, root), any_host_membership(spark, root))


def triple_overlap(spark: SparkSession, root: str, targeting=TARGETING_SEGMENT, measured=TRIPLE_MEASURED) -> DataFrame:
    return ex.triple_overlap(
        arms_table(spark, root), membership(spark, root), read_table(spark, root, "hierarchy"), targeting, measured
    )


def strategy_pair_overlap(spark: SparkSession, root: str) -> DataFrame:
    return ex.strategy_pair_overlap(arms_table(spark, root), read_table(spark, root, "hierarchy"))


def strategy_campaign_overlap(spark: SparkSession, root: str) -> DataFrame:
    return ex.strategy_campaign_overlap(arms_table(spark, root), read_table(spark, root, "hierarchy"))


def exclusive_cohorts(spark: SparkSession, root: str, a: str = COHORT_STRATEGIES[0], b: str = COHORT_STRATEGIES[1]) -> DataFrame:
    return ex.exclusive_cohorts(arms_table(spark, root), membership(spark, root), a, b)


def rollup_campaign_arms(spark: SparkSession, root: str) -> DataFrame:
    return ex.rollup_campaign_arms(arms_table(spark, root), read_table(spark, root, "hierarchy"))


def _clean_arms(spark: SparkSession, root: str, arms: DataFrame) -> DataFrame:
    """Clean campaign arms, written once: the A/A checks and the clean spend read them more
    than once, and the roll-up and the win joins behind them should run only once."""
    hierarchy = read_table(spark, root, "hierarchy")
    clean = ex.decontaminate_arms(ex.rollup_campaign_arms(arms, hierarchy), arms, read_table(spark, root, "win"), hierarchy)
    return snapshot(clean, "clean_arms")


def decontaminate_arms(spark: SparkSession, root: str) -> DataFrame:
    return _clean_arms(spark, root, arms_table(spark, root))


def treated_spend(spark: SparkSession, root: str) -> DataFrame:
    wins = ex.unique_wins(read_table(spark, root, "win"))
    return ex.treated_spend(wins, arms_table(spark, root), read_table(spark, root, "hierarchy"))


def paid_treated_spend(spark: SparkSession, root: str) -> DataFrame:
    hierarchy = read_table(spark, root, "hierarchy")
    wins, unmapped = ex.paid_wins(read_table(spark, root, "win"), hierarchy)
    quarantine(unmapped, "win")
    return ex.treated_spend(wins, arms_table(spark, root), hierarchy)


def experiment_spend_report(spark: SparkSession, root: str) -> DataFrame:
    """Impressions and spend won on test users, from the raw win and assignment logs."""
    return paid_treated_spend(spark, root)


def clean_treated_spend(spark: SparkSession, root: str) -> DataFrame:
    arms = arms_table(spark, root)
    return ex.clean_treated_spend(read_table(spark, root, "win"), _clean_arms(spark, root, arms), read_table(spark, root, "hierarchy"))


def random_half_split(spark: SparkSession, root: str, segment: str = SPLIT_SEGMENT, seed: int = 0) -> DataFrame:
    clean = _clean_arms(spark, root, arms_table(spark, root))
    return ex.random_half_split(clean, membership(spark, root), segment, seed)


def id_split(spark: SparkSession, root: str, segment: str = SPLIT_SEGMENT) -> DataFrame:
    clean = _clean_arms(spark, root, arms_table(spark, root))
    return ex.id_split(clean, membership(spark, root), segment)



# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the log tables registered as views under their own names. They state
# the same results record by record (row numbers, window functions) rather than through the
# closed forms used above, and the tests compare both.

# A cookie text decoded to its hex uid (NULL when it is not base64 of 16 bytes).
COOKIE_UID_SQL = """CASE WHEN regexp_full_match(rpad(translate({c}, ' -_', '++/'),
        (ceil(length({c}) / 4) * 4)::INT, '='), '[A-Za-z0-9+/]{{22}}==')
    THEN regexp_replace(hex(from_base64(rpad(translate({c}, ' -_', '++/'),
        (ceil(length({c}) / 4) * 4)::INT, '='))), '(..)(..)(..)(..)', '\\4\\3\\2\\1', 'g') END"""

# Campaign arms: the first record that differs from the first arm makes the user dirty.
CAMPAIGN_ARMS_SQL = """
WITH rec AS (
  SELECT entity_id, uid, arm, at_ms, seq,
         row_number() OVER (PARTITION BY entity_id, uid ORDER BY at_ms, seq) AS rn,
         first_value(arm) OVER (PARTITION BY entity_id, uid ORDER BY at_ms, seq) AS a0
  FROM assignment WHERE level = 'C' AND uid <> '-' AND arm IN ('T', 'C', 'N')
), s AS (
  SELECT entity_id, uid, min(rn) FILTER (WHERE arm <> a0) AS crn, max(rn) AS lrn
  FROM rec GROUP BY entity_id, uid
)
SELECT r.entity_id, r.uid,
       CASE WHEN s.crn IS NOT NULL THEN 'dirty' ELSE r.a0 END AS arm, r.at_ms
FROM rec r JOIN s ON r.entity_id = s.entity_id AND r.uid = s.uid AND r.rn = coalesce(s.crn, s.lrn)
"""

_PARENT_CONFLICTS = """
pc_rec AS (
  SELECT entity_id, uid, arm, at_ms, seq,
         first_value(arm) OVER (PARTITION BY entity_id, uid ORDER BY at_ms, seq) AS a0
  FROM assignment WHERE level = 'C' AND uid <> '-' AND arm IN ('T', 'C', 'N')
), pconf AS (
  SELECT entity_id AS campaign_id, uid, arg_min(at_ms, (at_ms, seq)) AS p_at,
         arg_min(seq, (at_ms, seq)) AS p_seq
  FROM pc_rec WHERE arm <> a0 GROUP BY entity_id, uid
)"""

# Strategy arms: anchor, own conflict, records inherited after the campaign's conflict, and
# the extra N row, each found by record number.
STRATEGY_ARMS_SQL = (
    "WITH"
    + _PARENT_CONFLICTS
    + """,
rec AS (
  SELECT a.entity_id, a.uid, a.arm, a.at_ms, a.seq,
         row_number() OVER (PARTITION BY a.entity_id, a.uid ORDER BY a.at_ms, a.seq) AS rn,
         coalesce(p.p_at IS NOT NULL AND (a.at_ms > p.p_at OR (a.at_ms = p.p_at AND a.seq > p.p_seq)), false) AS inh
  FROM assignment a
  LEFT JOIN hierarchy h ON h.strategy_id = a.entity_id
  LEFT JOIN pconf p ON p.campaign_id = h.campaign_id AND p.uid = a.uid
  WHERE a.level = 'TS' AND a.uid <> '-' AND a.arm IN ('T', 'C', 'N')
), anc AS (
  SELECT entity_id, uid, min(rn) FILTER (WHERE arm IN ('T', 'C')) AS arn FROM rec GROUP BY entity_id, uid
), anc2 AS (
  SELECT k.entity_id, k.uid, k.arn, r.arm AS aarm
  FROM anc k LEFT JOIN rec r ON r.entity_id = k.entity_id AND r.uid = k.uid AND r.rn = k.arn
), s AS (
  SELECT r.entity_id, r.uid, max(r.rn) AS lrn,
         min(r.rn) FILTER (WHERE k.arn IS NOT NULL AND r.rn > k.arn AND r.arm <> k.aarm) AS own_rn,
         max(r.rn) FILTER (WHERE r.inh) AS inh_last,
         min(r.rn) FILTER (WHERE r.inh) AS inh_first,
         any_value(k.arn) AS arn, any_value(k.aarm) AS aarm
  FROM rec r JOIN anc2 k ON k.entity_id = r.entity_id AND k.uid = r.uid
  GROUP BY r.entity_id, r.uid
), main AS (
  SELECT entity_id, uid,
         CASE WHEN inh_last IS NOT NULL OR own_rn IS NOT NULL THEN 'dirty' ELSE aarm END AS arm,
         coalesce(inh_last, own_rn, lrn) AS at_rn
  FROM s WHERE inh_last IS NOT NULL OR own_rn IS NOT NULL OR arn IS NOT NULL
), nrow AS (
  SELECT r.entity_id, r.uid, 'N' AS arm, max(r.rn) AS at_rn
  FROM rec r JOIN s ON s.entity_id = r.entity_id AND s.uid = r.uid
  WHERE r.arm = 'N' AND (s.arn IS NULL OR r.rn < s.arn) AND (s.inh_first IS NULL OR r.rn < s.inh_first)
  GROUP BY r.entity_id, r.uid
), rows AS (SELECT * FROM main UNION ALL SELECT * FROM nrow)
SELECT x.entity_id, x.uid, x.arm, r.at_ms
FROM rows x JOIN rec r ON r.entity_id = x.entity_id AND r.uid = x.uid AND r.rn = x.at_rn
"""
)

ARMS_CTE = f"""
camp AS ({CAMPAIGN_ARMS_SQL}),
strat AS ({STRATEGY_ARMS_SQL}),
arms AS (
  SELECT 'C' AS level, entity_id, uid, arm FROM camp
  UNION ALL SELECT 'TS' AS level, entity_id, uid, arm FROM strat
)"""

ARM_USERS_CTE = f"""
users AS (
  SELECT DISTINCT level, entity_id, arm, {COOKIE_UID_SQL.format(c="uid")} AS uid
  FROM arms WHERE arm IN ('T', 'C')
), dusers AS (SELECT * FROM users WHERE uid IS NOT NULL)"""

_HIT_UID = "upper(regexp_replace(CASE WHEN uid_got <> '-' THEN uid_got ELSE nullif(uid_set, '-') END, '^ruid=', ''))"

_CANONICAL_MEMBERS = f"""
members AS (
  SELECT DISTINCT segment, {_HIT_UID} AS uid FROM site_hit
  WHERE host = 'px.adsnet.test' AND segment <> '-' AND {_HIT_UID} IS NOT NULL
)"""

# Arm sizes over the hierarchy grid of campaigns and strategies, zeros included.
ARM_SIZES_SQL = f"""
WITH {ARMS_CTE},
grid AS (
  SELECT DISTINCT 'C' AS level, campaign_id AS entity_id FROM hierarchy
  UNION SELECT DISTINCT 'TS', strategy_id FROM hierarchy
), counts AS (
  SELECT level, entity_id, arm, count(DISTINCT uid) AS n FROM arms WHERE arm IN ('T', 'C') GROUP BY ALL
)
SELECT g.level, g.entity_id, a.arm, coalesce(c.n, 0)::BIGINT AS users
FROM grid g CROSS JOIN (VALUES ('T'), ('C')) a(arm)
LEFT JOIN counts c ON c.level = g.level AND c.entity_id = g.entity_id AND c.arm = a.arm
"""

# The flagship report: every entity with T or C users, both arms, every segment of any host.
EXPERIMENT_OVERLAP_REPORT_SQL = f"""
WITH {ARMS_CTE}, {ARM_USERS_CTE},
members AS (
  SELECT DISTINCT segment, {_HIT_UID} AS uid FROM site_hit
  WHERE segment <> '-' AND {_HIT_UID} IS NOT NULL
), sizes AS (SELECT level, entity_id, arm, count(*) AS n FROM dusers GROUP BY ALL),
ents AS (SELECT DISTINCT level, entity_id FROM dusers),
segs AS (SELECT DISTINCT segment FROM members),
hits AS (
  SELECT u.level, u.entity_id, u.arm, m.segment, count(*) AS n
  FROM dusers u JOIN members m ON m.uid = u.uid GROUP BY ALL
)
SELECT e.level, e.entity_id, a.arm, s.segment,
       coalesce(z.n, 0)::BIGINT AS arm_size, coalesce(h.n, 0)::BIGINT AS users
FROM ents e CROSS JOIN (VALUES ('T'), ('C')) a(arm) CROSS JOIN segs s
LEFT JOIN sizes z ON z.level = e.level AND z.entity_id = e.entity_id AND z.arm = a.arm
LEFT JOIN hits h ON h.level = e.level AND h.entity_id = e.entity_id AND h.arm = a.arm AND h.segment = s.segment
"""

_MEASURED = ", ".join(f"('{s}')" for s in MEASURED_SEGMENTS)
_TRIPLE = ", ".join(f"('{s}')" for s in TRIPLE_MEASURED)

# Arm users in each measured segment over the hierarchy grid.
ARM_SEGMENT_OVERLAP_SQL = f"""
WITH {ARMS_CTE}, {ARM_USERS_CTE}, {_CANONICAL_MEMBERS},
grid AS (
  SELECT DISTINCT 'C' AS level, campaign_id AS entity_id FROM hierarchy
  UNION SELECT DISTINCT 'TS', strategy_id FROM hierarchy
), sizes AS (SELECT level, entity_id, arm, count(*) AS n FROM dusers GROUP BY ALL),
hits AS (
  SELECT u.level, u.entity_id, u.arm, m.segment, count(*) AS n
  FROM dusers u JOIN members m ON m.uid = u.uid GROUP BY ALL
)
SELECT g.level, g.entity_id, a.arm, s.segment,
       coalesce(z.n, 0)::BIGINT AS arm_size, coalesce(h.n, 0)::BIGINT AS users
FROM grid g CROSS JOIN (VALUES ('T'), ('C')) a(arm) CROSS JOIN (VALUES {_MEASURED}) s(segment)
LEFT JOIN sizes z ON z.level = g.level AND z.entity_id = g.entity_id AND z.arm = a.arm
LEFT JOIN hits h ON h.level = g.level AND h.entity_id = g.entity_id AND h.arm = a.arm AND h.segment = s.segment
"""

# Arm, arm within the targeting segment, and arm within targeting and each measured segment.
TRIPLE_OVERLAP_SQL = f"""
WITH {ARMS_CTE}, {ARM_USERS_CTE}, {_CANONICAL_MEMBERS},
grid AS (
  SELECT DISTINCT 'C' AS level, campaign_id AS entity_id FROM hierarchy
  UNION SELECT DISTINCT 'TS', strategy_id FROM hierarchy
), targeted AS (
  SELECT * FROM dusers WHERE uid IN (SELECT uid FROM members WHERE segment = '{TARGETING_SEGMENT}')
), sizes AS (SELECT level, entity_id, arm, count(*) AS n FROM dusers GROUP BY ALL),
tsizes AS (SELECT level, entity_id, arm, count(*) AS n FROM targeted GROUP BY ALL),
both_ AS (
  SELECT t.level, t.entity_id, t.arm, m.segment AS measured, count(*) AS n
  FROM targeted t JOIN members m ON m.uid = t.uid GROUP BY ALL
)
SELECT g.level, g.entity_id, a.arm, s.measured, coalesce(z.n, 0)::BIGINT AS arm_size,
       coalesce(t.n, 0)::BIGINT AS targeted, coalesce(b.n, 0)::BIGINT AS both
FROM grid g CROSS JOIN (VALUES ('T'), ('C')) a(arm) CROSS JOIN (VALUES {_TRIPLE}) s(measured)
LEFT JOIN sizes z ON z.level = g.level AND z.entity_id = g.entity_id AND z.arm = a.arm
LEFT JOIN tsizes t ON t.level = g.level AND t.entity_id = g.entity_id AND t.arm = a.arm
LEFT JOIN both_ b ON b.level = g.level AND b.entity_id = g.entity_id AND b.arm = a.arm AND b.measured = s.measured
"""

_WINS = """
wins AS (SELECT DISTINCT ON (auction_id) * FROM win WHERE price IS NOT NULL)"""

_TREATED = """
SELECT 'TS' AS level, w.strategy_id AS entity_id, count(*)::BIGINT AS impressions,
       sum(w.price)::DECIMAL(38, 6) AS spend
FROM wins w
WHERE EXISTS (SELECT 1 FROM strat s WHERE s.entity_id = w.strategy_id AND s.uid = w.uid AND s.arm = 'T')
GROUP BY ALL
UNION ALL
SELECT 'C', h.campaign_id, count(*)::BIGINT, sum(w.price)::DECIMAL(38, 6)
FROM wins w JOIN hierarchy h ON h.strategy_id = w.strategy_id
WHERE EXISTS (SELECT 1 FROM camp c WHERE c.entity_id = h.campaign_id AND c.uid = w.uid AND c.arm = 'T')
GROUP BY ALL
"""

# Impressions and spend on test users, each level against its own arms; zero prices count.
TREATED_SPEND_SQL = f"WITH {ARMS_CTE}, {_WINS} {_TREATED}"

# Treated spend over positive prices of strategies known to the hierarchy.
PAID_TREATED_SPEND_SQL = f"""WITH {ARMS_CTE},
wins AS (
  SELECT DISTINCT ON (auction_id) * FROM win
  WHERE price IS NOT NULL AND price > 0 AND strategy_id <> '-'
    AND strategy_id IN (SELECT strategy_id FROM hierarchy)
) {_TREATED}"""

# The four test and control cells of every pair of hierarchy strategies, zeros included.
STRATEGY_PAIR_OVERLAP_SQL = f"""
WITH {ARMS_CTE},
s AS (SELECT DISTINCT entity_id, uid, arm FROM strat WHERE arm IN ('T', 'C')),
ids AS (SELECT DISTINCT strategy_id FROM hierarchy),
pairs AS (
  SELECT a.strategy_id AS sa, b.strategy_id AS sb FROM ids a JOIN ids b
  ON CAST(a.strategy_id AS BIGINT) < CAST(b.strategy_id AS BIGINT)
), cnt AS (
  SELECT x.entity_id AS sa, y.entity_id AS sb, x.arm AS aa, y.arm AS ab, count(DISTINCT x.uid) AS n
  FROM s x JOIN s y ON x.uid = y.uid AND CAST(x.entity_id AS BIGINT) < CAST(y.entity_id AS BIGINT)
  GROUP BY ALL
)
SELECT p.sa AS strategy_a, p.sb AS strategy_b, a1.arm AS arm_a, a2.arm AS arm_b,
       coalesce(c.n, 0)::BIGINT AS users
FROM pairs p CROSS JOIN (VALUES ('T'), ('C')) a1(arm) CROSS JOIN (VALUES ('T'), ('C')) a2(arm)
LEFT JOIN cnt c ON c.sa = p.sa AND c.sb = p.sb AND c.aa = a1.arm AND c.ab = a2.arm
"""


def _over(sql: str, source: str) -> str:
    """The same arm SQL over another relation of assignment records."""
    return sql.replace("FROM assignment", f"FROM {source}")


# Campaign and strategy arms after dropping records of fragile cookie IDs.
STABLE_ID_ARMS_SQL = f"""
WITH stable AS (SELECT * FROM assignment WHERE NOT regexp_matches(uid, '[+/]'))
SELECT 'C' AS level, entity_id, uid, arm, at_ms FROM ({_over(CAMPAIGN_ARMS_SQL, "stable")})
UNION ALL
SELECT 'TS' AS level, entity_id, uid, arm, at_ms FROM ({_over(STRATEGY_ARMS_SQL, "stable")})
"""

# Fragile test and control rows moved to N at the job time, merged with an existing N row.
NEUTRALIZE_FRAGILE_IDS_SQL = f"""
WITH a AS (
  SELECT 'C' AS level, entity_id, uid, arm, at_ms FROM ({CAMPAIGN_ARMS_SQL})
  UNION ALL SELECT 'TS' AS level, entity_id, uid, arm, at_ms FROM ({STRATEGY_ARMS_SQL})
), moved AS (
  SELECT level, entity_id, uid,
         CASE WHEN arm IN ('T', 'C') AND regexp_matches(uid, '[+/]') THEN 'N' ELSE arm END AS arm,
         CASE WHEN arm IN ('T', 'C') AND regexp_matches(uid, '[+/]') THEN {AS_OF_MS} ELSE at_ms END AS at_ms
  FROM a
)
SELECT level, entity_id, uid, arm, max(at_ms) AS at_ms FROM moved GROUP BY ALL
"""

_ROLLED = f"""
strat AS ({STRATEGY_ARMS_SQL}),
rolled AS (
  SELECT h.campaign_id, s.uid, CASE WHEN bool_or(s.arm = 'T') THEN 'T' ELSE 'C' END AS arm
  FROM strat s JOIN hierarchy h ON h.strategy_id = s.entity_id WHERE s.arm IN ('T', 'C') GROUP BY ALL
)"""

# Campaign test and control rolled up from strategy arms.
ROLLUP_CAMPAIGN_ARMS_SQL = f"WITH {_ROLLED} SELECT campaign_id, uid, arm FROM rolled"

_CLEAN = f"""{_ROLLED},
mapped AS (SELECT w.uid, w.strategy_id, h.campaign_id FROM win w JOIN hierarchy h ON h.strategy_id = w.strategy_id),
clean AS (
  SELECT r.campaign_id, r.uid, r.arm FROM rolled r
  WHERE NOT (r.arm = 'C' AND EXISTS (SELECT 1 FROM mapped m WHERE m.campaign_id = r.campaign_id AND m.uid = r.uid))
    AND NOT (r.arm = 'T' AND EXISTS (
      SELECT 1 FROM mapped m WHERE m.campaign_id = r.campaign_id AND m.uid = r.uid
        AND NOT EXISTS (SELECT 1 FROM strat s WHERE s.entity_id = m.strategy_id AND s.uid = m.uid AND s.arm = 'T')))
)"""

# Rolled arms without contaminated users.
DECONTAMINATE_ARMS_SQL = f"WITH {_CLEAN} SELECT campaign_id, uid, arm FROM clean"

# Campaign impressions and spend on the clean test users.
CLEAN_TREATED_SPEND_SQL = f"""
WITH {_CLEAN}, {_WINS}
SELECT h.campaign_id, count(*)::BIGINT AS impressions, sum(w.price)::DECIMAL(38, 6) AS spend
FROM wins w JOIN hierarchy h ON h.strategy_id = w.strategy_id
WHERE EXISTS (SELECT 1 FROM clean c WHERE c.campaign_id = h.campaign_id AND c.uid = w.uid AND c.arm = 'T')
GROUP BY h.campaign_id
"""

# Clean arms split on the first hex digit of the user's uid, with members of the segment.
ID_SPLIT_SQL = f"""
WITH {_CLEAN}, {_CANONICAL_MEMBERS},
d AS (
  SELECT DISTINCT campaign_id, arm, {COOKIE_UID_SQL.format(c="uid")} AS uid FROM clean
), g AS (
  SELECT campaign_id, arm, uid, CASE WHEN substr(uid, 1, 1) < '5' THEN 'low' ELSE 'high' END AS grp
  FROM d WHERE uid IS NOT NULL
)
SELECT g.campaign_id, g.arm, g.grp AS "group", count(*)::BIGINT AS group_size, count(m.uid)::BIGINT AS users
FROM g LEFT JOIN (SELECT uid FROM members WHERE segment = '{SPLIT_SEGMENT}') m ON m.uid = g.uid
GROUP BY ALL
"""

# The four test and control cells of every hierarchy strategy against every campaign.
STRATEGY_CAMPAIGN_OVERLAP_SQL = f"""
WITH {ARMS_CTE},
s AS (SELECT DISTINCT entity_id, uid, arm FROM strat WHERE arm IN ('T', 'C')),
c AS (SELECT DISTINCT entity_id, uid, arm FROM camp WHERE arm IN ('T', 'C')),
counts AS (
  SELECT s.entity_id AS strategy_id, c.entity_id AS campaign_id, s.arm AS arm_s, c.arm AS arm_c, count(DISTINCT s.uid) AS n
  FROM s JOIN c ON c.uid = s.uid GROUP BY ALL
), grid AS (
  SELECT * FROM (SELECT DISTINCT strategy_id FROM hierarchy) CROSS JOIN (SELECT DISTINCT campaign_id FROM hierarchy)
  CROSS JOIN (VALUES ('T'), ('C')) a(arm_s) CROSS JOIN (VALUES ('T'), ('C')) b(arm_c)
)
SELECT g.strategy_id, g.campaign_id, g.arm_s, g.arm_c, coalesce(n, 0)::BIGINT AS users
FROM grid g LEFT JOIN counts k
  ON k.strategy_id = g.strategy_id AND k.campaign_id = g.campaign_id AND k.arm_s = g.arm_s AND k.arm_c = g.arm_c
"""

# Cohorts of two strategies' test and control users, overall and per canonical-host segment.
EXCLUSIVE_COHORTS_SQL = f"""
WITH strat AS ({STRATEGY_ARMS_SQL}), {_CANONICAL_MEMBERS},
sa AS (SELECT * FROM strat WHERE entity_id IN ('{COHORT_STRATEGIES[0]}', '{COHORT_STRATEGIES[1]}') AND arm IN ('T', 'C')),
users AS (
  SELECT uid, max(arm) FILTER (WHERE entity_id = '{COHORT_STRATEGIES[0]}') AS arm_a,
         max(arm) FILTER (WHERE entity_id = '{COHORT_STRATEGIES[1]}') AS arm_b
  FROM sa GROUP BY uid
), overall AS (SELECT arm_a, arm_b, count(*) AS n FROM users GROUP BY ALL),
grid AS (
  SELECT * FROM (VALUES ('T'), ('C'), (NULL)) a(arm_a) CROSS JOIN (VALUES ('T'), ('C'), (NULL)) b(arm_b)
  WHERE arm_a IS NOT NULL OR arm_b IS NOT NULL
), per AS (
  SELECT u.arm_a, u.arm_b, m.segment, count(*) AS n
  FROM (SELECT arm_a, arm_b, {COOKIE_UID_SQL.format(c="uid")} AS hex FROM users) u JOIN members m ON m.uid = u.hex
  GROUP BY ALL
)
SELECT g.arm_a, g.arm_b, NULL::VARCHAR AS segment, coalesce(o.n, 0)::BIGINT AS users
FROM grid g LEFT JOIN overall o ON o.arm_a IS NOT DISTINCT FROM g.arm_a AND o.arm_b IS NOT DISTINCT FROM g.arm_b
UNION ALL
SELECT arm_a, arm_b, segment, n::BIGINT FROM per
"""

# Each clean arm split into its first half by md5 of `0:<uid>` and the rest, with segment members.
RANDOM_HALF_SPLIT_SQL = f"""
WITH {_CLEAN}, {_CANONICAL_MEMBERS},
r AS (
  SELECT campaign_id, arm, uid,
         row_number() OVER (PARTITION BY campaign_id, arm ORDER BY md5('0:' || uid), uid) AS rk,
         count(*) OVER (PARTITION BY campaign_id, arm) AS n
  FROM clean
), h AS (
  SELECT campaign_id, arm, CASE WHEN rk <= n // 2 THEN 'a' ELSE 'b' END AS half,
         {COOKIE_UID_SQL.format(c="uid")} AS hex
  FROM r
), counted AS (
  SELECT h.campaign_id, h.arm, h.half, count(*) AS half_size, count(s.uid) AS users
  FROM h LEFT JOIN (SELECT uid FROM members WHERE segment = '{SPLIT_SEGMENT}') s ON s.uid = h.hex
  GROUP BY ALL
), grid AS (SELECT DISTINCT c.campaign_id, c.arm, x.half FROM clean c CROSS JOIN (VALUES ('a'), ('b')) x(half))
SELECT g.campaign_id, g.arm, g.half, coalesce(k.half_size, 0)::BIGINT AS half_size, coalesce(k.users, 0)::BIGINT AS users
FROM grid g LEFT JOIN counted k ON k.campaign_id = g.campaign_id AND k.arm = g.arm AND k.half = g.half
"""
