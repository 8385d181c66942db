"""ID sync with partners: match-response validation, the match table, exclusions and the
choice of a partner for each outbound sync request.

Partner codes are the integers 1 to 13. Pixel exclusion rules and partner lists are small
catalog tables and are broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelflow.functions.fields import MISSING, is_digits, strip_label
from pixelflow.functions.ids import sync_uid, uid_from_field

PARTNER_CODES = tuple(range(1, 14))
PARTNER_ID_BYTES = 27
MATCH_LIFETIME_S = 15_724_800  # 182 days, renewed by every write
# Exchange-specific exclusions: partners never synced for requests from these exchanges.
EXCHANGE_EXCLUSIONS = {"adx": (5, 6, 9)}
DEFAULT_PIXEL_RULES = {"3301": (2, 7), "3302": (1,)}


def typed_match_responses(responses: DataFrame) -> DataFrame:
    """The match-response log typed: field labels removed, `-` and empty text as NULL."""
    return responses.select(
        "feed",
        "at_ms",
        F.col("request_time").cast("double").alias("request_time"),
        strip_label("gid", "GID: ").alias("partner_uid"),
        strip_label("cver", "CVER: ").alias("cver"),
        (strip_label("error", "ERROR: ")).try_cast("int").alias("error_code"),
        uid_from_field("uid_got").alias("uid_got"),
        uid_from_field("uid_set").alias("uid_set"),
        (F.col("status")).try_cast("int").alias("status"),
    )


def match_status(responses: DataFrame) -> DataFrame:
    """Responses with partner_uid, uid and the status of their first failing check."""
    partner_uid = strip_label("gid", "GID: ")
    uid = sync_uid()
    status = (
        F.when(partner_uid.isNull(), F.lit("no_partner_id"))
        .when(F.octet_length(partner_uid) != F.lit(PARTNER_ID_BYTES), F.lit("bad_length"))
        .when(uid.isNull(), F.lit("no_uid"))
        .otherwise(F.lit("ok"))
    )
    return responses.select("feed", "at_ms", partner_uid.alias("partner_uid"), uid.alias("uid"), status.alias("status"))


def validate_matches(responses: DataFrame) -> DataFrame:
    """Responses per (feed, status), repeats included."""
    return match_status(responses).groupBy("feed", "status").agg(F.count(F.lit(1)).alias("responses"))


def fold_matches(rows: DataFrame) -> DataFrame:
    """Latest (at_ms, then largest partner_uid) match per uid; an order-free max."""
    return rows.groupBy("uid").agg(F.max(F.struct(F.col("matched_at"), F.col("partner_uid"))).alias("m")).select(
        "uid", F.col("m.partner_uid").alias("partner_uid"), F.col("m.matched_at").alias("matched_at")
    )


def match_table(responses: DataFrame, as_of: int, prior: DataFrame | None = None) -> DataFrame:
    """Latest partner ID per uid from valid responses; each write renews a 182-day lifetime,
    and rows expired at `as_of` are dropped."""
    rows = (
        match_status(responses)
        .filter(F.col("status") == F.lit("ok"))
        .select("uid", "partner_uid", F.col("at_ms").alias("matched_at"))
    )
    if prior is not None:
        rows = rows.unionByName(prior.select("uid", "partner_uid", "matched_at"))
    return with_expiry(fold_matches(rows), as_of)


def with_expiry(matches: DataFrame, as_of: int) -> DataFrame:
    expires = (F.floor(F.col("matched_at") / 1000) + F.lit(MATCH_LIFETIME_S)).cast("long")
    return matches.withColumn("expires_at", expires).filter(F.col("expires_at") >= F.lit(as_of))


def pixel_rules_frame(spark, rules: Mapping[str, Sequence[int]] = DEFAULT_PIXEL_RULES) -> DataFrame:
    """(pixel_id, excluded) from a mapping of pixel id to excluded partner codes."""
    return spark.createDataFrame(
        [(p, [int(c) for c in codes]) for p, codes in rules.items()],
        T.StructType([T.StructField("pixel_id", T.StringType()), T.StructField("pixel_excluded", T.ArrayType(T.IntegerType()))]),
    )


def pixel_rules_from_rows(rows: DataFrame) -> DataFrame:
    """Pixel exclusion rules from catalog rows (pixel_id, partner_code)."""
    return rows.groupBy("pixel_id").agg(F.collect_set(F.col("partner_code").cast("int")).alias("pixel_excluded"))


def _requested_exclusions(npcs) -> F.Column:
    tokens = F.transform(F.split(npcs, ","), lambda t: (F.regexp_replace(t, r"^\s+|\s+$", "")).try_cast("int"))
    return F.filter(tokens, lambda c: c.isNotNull() & c.between(PARTNER_CODES[0], PARTNER_CODES[-1]))


def effective_exclusions(requests: DataFrame, pixel_rules: DataFrame, keep: Sequence[str] = ("req_id",)) -> DataFrame:
    """The columns `keep` and `excluded`: the pixel's rule when the pixel id is numeric, else the request's
    own `npcs` list, plus the exchange's exclusions; sorted and distinct."""
    exchange = F.lit(None).cast("array<int>")
    for exch, codes in EXCHANGE_EXCLUSIONS.items():
        exchange = F.when(F.col("exch") == F.lit(exch), F.array(*[F.lit(c) for c in codes])).otherwise(exchange)
    numeric = is_digits("pixel_id")
    base = F.when(numeric, F.coalesce(F.col("pixel_excluded"), F.array().cast("array<int>"))).otherwise(
        _requested_exclusions(F.col("npcs"))
    )
    excluded = F.array_sort(F.array_distinct(F.concat(base, F.coalesce(exchange, F.array().cast("array<int>")))))
    return requests.join(pixel_rules, "pixel_id", "left").select(*keep, excluded.alias("excluded"))


def eligible_partners(exclusions: DataFrame, partners: Sequence[int] = PARTNER_CODES) -> DataFrame:
    """(req_id, partner_code, rank) for each partner not excluded, ranked in code order."""
    codes = F.array(*[F.lit(int(c)) for c in sorted(partners)])
    return exclusions.select("req_id", F.posexplode(F.array_except(codes, F.col("excluded"))).alias("pos", "partner_code")).select(
        "req_id", F.col("partner_code").cast("int"), (F.col("pos") + 1).cast("int").alias("rank")
    )


def allocate_partners(exclusions: DataFrame, seed: int = 0, partners: Sequence[int] = PARTNER_CODES) -> DataFrame:
    """One partner per request (req_id, pc, excluded): a known explicit `pc` wins even if excluded; else a uniform,
    reproducible pick among the eligible codes; else none."""
    codes = F.array(*[F.lit(int(c)) for c in sorted(partners)])
    eligible = F.array_except(codes, F.col("excluded"))
    n = F.size(eligible)
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col("req_id").cast("string"))), 1, 15), 16, 10).cast("long")
    pick = F.element_at(eligible, (F.pmod(h, n) + 1).cast("int"))
    explicit = (F.col("pc")).try_cast("int")
    known = is_digits("pc") & F.array_contains(codes, explicit)
    return exclusions.select(
        "req_id",
        F.when(known, explicit).when(n > 0, pick).cast("int").alias("partner_code"),
        F.when(known, F.lit("explicit")).when(n > 0, F.lit("random")).otherwise(F.lit("none")).alias("source"),
    )


def inbound_sync_outcomes(requests: DataFrame, partners: DataFrame) -> DataFrame:
    """Classifies exchange-initiated syncs: `no_id` without a uid, `no_partner` without a code,
    `unknown_partner` for a code not in `partners` (partner_code, name), else the partner's
    name. Returns the counts per outcome."""
    uid = sync_uid()
    code = F.when(F.col("pc") != F.lit(MISSING), F.col("pc"))
    j = requests.join(
        partners.select(F.col("partner_code").cast("string").alias("pc"), F.col("name")), "pc", "left"
    )
    outcome = (
        F.when(uid.isNull(), F.lit("no_id"))
        .when(code.isNull(), F.lit("no_partner"))
        .when(F.col("name").isNull(), F.lit("unknown_partner"))
        .otherwise(F.col("name"))
    )
    return j.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("requests"))
