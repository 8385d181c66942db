"""ID sync jobs: match responses to the match table, and partner choice for sync requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelflow.operators import sync as sy
from pixelflow.plans.common import AS_OF
from pixelflow.sources.state import append_ledger, snapshot
from pixelflow.sources.tables import read_table

#: Codes of the partners that start syncs themselves.
INBOUND_PARTNERS = ("brio", "cuvo", "delt", "emra", "fenn", "gall", "hyla", "isko", "juno")


def typed_match_responses(spark: SparkSession, root: str) -> DataFrame:
    return sy.typed_match_responses(read_table(spark, root, "sync_response"))


def validate_matches(spark: SparkSession, root: str) -> DataFrame:
    return sy.validate_matches(read_table(spark, root, "sync_response"))


def match_table(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    return sy.match_table(read_table(spark, root, "sync_response"), as_of)


def match_table_refresh(spark: SparkSession, root: str, prior: DataFrame | None = None, as_of: int = AS_OF) -> DataFrame:
    """Counts responses per validation status into the ledger and writes the match snapshot."""
    responses = read_table(spark, root, "sync_response")
    append_ledger(sy.validate_matches(responses).withColumn("as_of", F.lit(as_of).cast("long")), "match_status")
    return snapshot(sy.match_table(responses, as_of, prior), "matches")


def _exclusions(spark: SparkSession, root: str, keep: tuple[str, ...] = ("req_id",)) -> DataFrame:
    return sy.effective_exclusions(read_table(spark, root, "sync_request"), sy.pixel_rules_frame(spark), keep)


def effective_exclusions(spark: SparkSession, root: str) -> DataFrame:
    return _exclusions(spark, root)


def eligible_partners(spark: SparkSession, root: str) -> DataFrame:
    return sy.eligible_partners(_exclusions(spark, root))


def allocate_partners(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    return sy.allocate_partners(_exclusions(spark, root, ("req_id", "pc")), seed)


def inbound_sync_outcomes(spark: SparkSession, root: str, partners: Sequence[str] = INBOUND_PARTNERS) -> DataFrame:
    """Syncs that exchanges started, counted by outcome: no ID, no partner code, an unknown one, or the partner."""
    known = spark.createDataFrame([(code, code) for code in partners], "partner_code string, name string")
    return sy.inbound_sync_outcomes(read_table(spark, root, "inbound_sync"), known)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the log tables registered as views under their own names.

VALIDATED_MATCHES_CTE = """
WITH r AS (
  SELECT feed, at_ms,
         nullif(nullif(CASE WHEN starts_with(gid, 'GID: ') THEN substr(gid, 6) ELSE gid END, '-'), '') AS partner_uid,
         upper(regexp_replace(CASE WHEN uid_set <> '-' THEN uid_set ELSE nullif(uid_got, '-') END, '^ruid=', '')) AS uid
  FROM sync_response
), c AS (
  SELECT *, CASE WHEN partner_uid IS NULL THEN 'no_partner_id'
                 WHEN octet_length(encode(partner_uid)) <> 27 THEN 'bad_length'
                 WHEN uid IS NULL THEN 'no_uid' ELSE 'ok' END AS status
  FROM r
)"""

# Requests without any uid, then without or with an unknown partner code, then per partner.
INBOUND_SYNC_OUTCOMES_SQL = f"""
SELECT CASE WHEN uid_got = '-' AND uid_set = '-' THEN 'no_id' WHEN pc = '-' THEN 'no_partner'
            WHEN pc NOT IN {INBOUND_PARTNERS} THEN 'unknown_partner' ELSE pc END AS outcome, count(*) AS requests
FROM inbound_sync GROUP BY ALL
"""

# Responses per feed and status of their first failing check.
VALIDATE_MATCHES_SQL = VALIDATED_MATCHES_CTE + """
SELECT feed, status, count(*)::BIGINT AS responses FROM c GROUP BY ALL
"""

# Latest valid partner ID per uid with its renewed lifetime, expired rows dropped.
MATCH_TABLE_SQL = VALIDATED_MATCHES_CTE + f"""
SELECT uid, arg_max(partner_uid, (at_ms, partner_uid)) AS partner_uid, max(at_ms) AS matched_at,
       (floor(max(at_ms) / 1000) + {sy.MATCH_LIFETIME_S})::BIGINT AS expires_at
FROM c WHERE status = 'ok' GROUP BY uid
HAVING floor(max(at_ms) / 1000) + {sy.MATCH_LIFETIME_S} >= {AS_OF}
"""


def _unlabel(c: str, label: str) -> str:
    return f"nullif(nullif(CASE WHEN starts_with({c}, '{label}') THEN substr({c}, {len(label) + 1}) ELSE {c} END, '-'), '')"


# The match-response log typed, labels removed, repeats kept.
TYPED_MATCH_RESPONSES_SQL = f"""
SELECT feed, at_ms, CAST(request_time AS DOUBLE) AS request_time, {_unlabel('gid', 'GID: ')} AS partner_uid,
       {_unlabel('cver', 'CVER: ')} AS cver, TRY_CAST({_unlabel('error', 'ERROR: ')} AS INTEGER) AS error_code,
       upper(regexp_replace(nullif(uid_got, '-'), '^ruid=', '')) AS uid_got,
       upper(regexp_replace(nullif(uid_set, '-'), '^ruid=', '')) AS uid_set,
       TRY_CAST(status AS INTEGER) AS status
FROM sync_response
"""

_RULES = ", ".join(f"('{p}', {list(codes)})" for p, codes in sy.DEFAULT_PIXEL_RULES.items())
_EXCHANGES = " ".join(f"WHEN exch = '{x}' THEN {list(codes)}" for x, codes in sy.EXCHANGE_EXCLUSIONS.items())
_FIRST, _LAST = sy.PARTNER_CODES[0], sy.PARTNER_CODES[-1]

# Excluded partner codes per request: the numeric pixel's rule, else the request's own list,
# plus the exchange's codes.
EFFECTIVE_EXCLUSIONS_SQL = rf"""
WITH rules(pixel_id, codes) AS (VALUES {_RULES}),
base AS (
  SELECT q.req_id,
         CASE WHEN regexp_full_match(q.pixel_id, '[0-9]+') THEN coalesce(rules.codes, []::INTEGER[])
              ELSE list_filter(
                     list_transform(string_split(q.npcs, ','),
                                    lambda t: TRY_CAST(regexp_replace(t, '^\s+|\s+$', '', 'g') AS INTEGER)),
                     lambda c: c BETWEEN {_FIRST} AND {_LAST}) END AS own,
         CASE {_EXCHANGES} ELSE []::INTEGER[] END AS by_exchange
  FROM sync_request q LEFT JOIN rules ON rules.pixel_id = q.pixel_id
)
SELECT req_id, list_sort(list_distinct(list_concat(own, by_exchange)))::INTEGER[] AS excluded FROM base
"""

# Every partner code a request may go to, ranked in code order.
ELIGIBLE_PARTNERS_SQL = f"""
WITH x AS ({EFFECTIVE_EXCLUSIONS_SQL})
SELECT req_id, code::INTEGER AS partner_code,
       row_number() OVER (PARTITION BY req_id ORDER BY code)::INTEGER AS rank
FROM x, range({_FIRST}, {_LAST + 1}) t(code)
WHERE NOT list_contains(excluded, code::INTEGER)
"""

# One partner per request: a known explicit code, else an md5-seeded pick among the eligible.
ALLOCATE_PARTNERS_SQL = f"""
WITH x AS ({EFFECTIVE_EXCLUSIONS_SQL}),
e AS (
  SELECT req_id, list_filter(range({_FIRST}, {_LAST + 1}), lambda c: NOT list_contains(excluded, c::INTEGER)) AS el
  FROM x
),
j AS (
  SELECT q.req_id, e.el,
         regexp_full_match(q.pc, '[0-9]+') AND TRY_CAST(q.pc AS INTEGER) BETWEEN {_FIRST} AND {_LAST} AS known,
         TRY_CAST(q.pc AS INTEGER) AS explicit,
         ('0x' || substr(md5('0:' || CAST(q.req_id AS VARCHAR)), 1, 15))::UBIGINT AS h
  FROM sync_request q JOIN e ON e.req_id = q.req_id
)
SELECT req_id,
       (CASE WHEN known THEN explicit WHEN len(el) > 0 THEN el[(h % len(el))::INTEGER + 1] END)::INTEGER AS partner_code,
       CASE WHEN known THEN 'explicit' WHEN len(el) > 0 THEN 'random' ELSE 'none' END AS source
FROM j
"""
