"""Segment membership: first and last seen, activity windows, expiry, archive, sizes, panels.

Membership is one row per (segment, uid) with `first_seen` and `last_seen` in epoch seconds.
It is derived from the hit log, so it can always be rebuilt, and min/max make it insensitive
to repeated and late lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelflow.functions.fields import MISSING, epoch_day, epoch_seconds
from pixelflow.functions.ids import cookie_to_uid, hit_uid

CANONICAL_HOST = "px.adsnet.test"
HOUR = 3600
MONTH = 2_592_000
WEEK = 604_800


def filter_canonical_host(hits: DataFrame, host: str = CANONICAL_HOST) -> DataFrame:
    """Hits on the canonical tracking host only; alias-host hits are redirects, not visits."""
    return hits.filter(F.col("host") == F.lit(host))


def segment_hits(hits: DataFrame, host: str | None = CANONICAL_HOST) -> DataFrame:
    """(segment, uid, at_s) of hits that name a segment and carry a uid."""
    h = hits if host is None else filter_canonical_host(hits, host)
    return (
        h.filter(F.col("segment") != F.lit(MISSING))
        .select("segment", hit_uid().alias("uid"), epoch_seconds("at_ms").alias("at_s"))
        .filter(F.col("uid").isNotNull())
    )


def fold_membership(rows: DataFrame) -> DataFrame:
    """Min/max fold of (segment, uid, first_seen, last_seen) rows; idempotent and order-free."""
    return rows.groupBy("segment", "uid").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def segment_membership(hits: DataFrame, prior: DataFrame | None = None, host: str | None = CANONICAL_HOST) -> DataFrame:
    """First and last visit in whole seconds per (segment, uid), merged with a prior table."""
    rows = segment_hits(hits, host).select(
        "segment", "uid", F.col("at_s").alias("first_seen"), F.col("at_s").alias("last_seen")
    )
    if prior is not None:
        rows = rows.unionByName(prior.select("segment", "uid", "first_seen", "last_seen"))
    return fold_membership(rows)


def event_segments(ad_events: DataFrame) -> DataFrame:
    """Membership of ad-event segments `<event>:sp:ts=<cid>`, or `<event>:sp:all` without cid."""
    seg = F.when(
        F.col("cid") != F.lit(MISSING), F.concat(F.col("event"), F.lit(":sp:ts="), F.col("cid"))
    ).otherwise(F.concat(F.col("event"), F.lit(":sp:all")))
    rows = ad_events.select(
        seg.alias("segment"),
        hit_uid().alias("uid"),
        epoch_seconds("at_ms").alias("first_seen"),
        epoch_seconds("at_ms").alias("last_seen"),
    ).filter(F.col("uid").isNotNull())
    return fold_membership(rows)


def flag_repeat_visits(hits: DataFrame, host: str = CANONICAL_HOST) -> DataFrame:
    """Each distinct segment hit with the user's first-seen time there and a repeat flag.

    The first hit per (segment, uid) comes from a min aggregation (partial, map-side) joined
    back, rather than a window that would sort every hit of a hot user in one task.
    """
    h = (
        filter_canonical_host(hits.dropDuplicates(["src_file", "line_no"]), host)
        .filter(F.col("segment") != F.lit(MISSING))
        .select("src_file", "line_no", "segment", hit_uid().alias("uid"), "at_ms")
        .filter(F.col("uid").isNotNull())
    )
    order = F.struct("at_ms", "src_file", "line_no")
    firsts = h.groupBy("segment", "uid").agg(F.min(order).alias("first"))
    return h.join(firsts, ["segment", "uid"]).select(
        "src_file",
        "line_no",
        "segment",
        "uid",
        epoch_seconds(F.col("first.at_ms")).alias("first_seen"),
        (order != F.col("first")).alias("is_repeat"),
    )


def active_members(membership: DataFrame, as_of: int, seconds: int) -> DataFrame:
    """Members last seen in [as_of - seconds, as_of], both ends inclusive."""
    return membership.filter(F.col("last_seen").between(as_of - seconds, as_of)).select("segment", "uid", "last_seen")


def segment_freshness(membership: DataFrame, as_of: int, seconds: int = WEEK) -> DataFrame:
    """Members, old (<= cutoff) and current (>= cutoff) per segment; the cutoff counts twice."""
    cutoff = as_of - seconds
    return membership.groupBy("segment").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("last_seen") <= F.lit(cutoff)).alias("old"),
        F.count_if(F.col("last_seen") >= F.lit(cutoff)).alias("current"),
    )


def expire_members(membership: DataFrame, as_of: int, seconds: int = WEEK) -> DataFrame:
    """Membership without rows last seen at or before the cutoff."""
    return membership.filter(F.col("last_seen") > F.lit(as_of - seconds))


def archive_members(prior: DataFrame | None, active: DataFrame, as_of: int) -> DataFrame:
    """Upserts active members into the archive, scored by the job time, not the visit time."""
    rows = active.select("segment", "uid", F.lit(as_of).cast("long").alias("archived_at"))
    if prior is not None:
        rows = rows.unionByName(prior.select("segment", "uid", F.col("archived_at").cast("long")))
    return rows.groupBy("segment", "uid").agg(F.max("archived_at").alias("archived_at"))


def user_segment_sets(active: DataFrame) -> DataFrame:
    """Each user's sorted, distinct, non-empty array of segments."""
    return active.groupBy("uid").agg(F.array_sort(F.collect_set("segment")).alias("segments"))


def pixel_recency(hits: DataFrame, as_of: int, seconds: int = MONTH) -> DataFrame:
    """Last firing per (uid, pixel) while within `seconds` of the job time."""
    return (
        hits.filter(F.col("pixel_id") != F.lit(MISSING))
        .select(hit_uid().alias("uid"), "pixel_id", epoch_seconds("at_ms").alias("at_s"))
        .filter(F.col("uid").isNotNull())
        .groupBy("uid", "pixel_id")
        .agg(F.max("at_s").alias("last_fired"))
        .filter(F.col("last_fired") >= F.lit(as_of - seconds))
    )


def segment_sizes(membership: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Users of each requested segment, 0 when it has none."""
    spark = membership.sparkSession
    requested = spark.createDataFrame([(s,) for s in dict.fromkeys(segments)], "segment string")
    counts = (
        membership.join(requested, "segment", "left_semi")
        .groupBy("segment")
        .agg(F.countDistinct("uid").alias("users"))
    )
    return (
        requested.join(counts, "segment", "left")
        .select("segment", F.coalesce("users", F.lit(0)).cast("long").alias("users"))
    )


def audience_overlap(cookies: DataFrame, membership: DataFrame) -> DataFrame:
    """Distinct valid users of a cookie list and their overlap with each segment.

    The first row (segment NULL) carries list_users and rejects; each segment with at least one
    list user follows. Rejected cookie texts are counted apart and never as a user.
    """
    decoded = cookies.select("cookie").distinct().withColumn("uid", cookie_to_uid("cookie"))
    totals = decoded.agg(
        F.countDistinct("uid").alias("list_users"),
        F.count_if(F.col("uid").isNull()).alias("rejects"),
    ).select(
        F.lit(None).cast("string").alias("segment"),
        F.lit(None).cast("long").alias("users"),
        F.col("list_users").cast("long"),
        F.col("rejects").cast("long"),
    )
    users = decoded.filter(F.col("uid").isNotNull()).select("uid").distinct()
    per_segment = (
        membership.select("segment", "uid")
        .join(users, "uid", "left_semi")
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("users"))
        .select("segment", "users", F.lit(None).cast("long").alias("list_users"), F.lit(None).cast("long").alias("rejects"))
    )
    return totals.unionByName(per_segment)


def _seeded_hash(*parts) -> F.Column:
    return F.md5(F.concat_ws(":", *parts))


def sample_panel(membership: DataFrame, segments: Sequence[str], n: int = 100, seed: int = 0) -> DataFrame:
    """Exactly n users per segment by md5(`<seed>:<segment>:<uid>`), ties by uid; small
    segments whole. `row_number() <= n` plans a per-partition group limit before the shuffle,
    so a hot segment sends at most n rows per map task."""
    m = membership.filter(F.col("segment").isin(*segments)).select("segment", "uid")
    h = _seeded_hash(F.lit(str(seed)), F.col("segment"), F.col("uid"))
    w = Window.partitionBy("segment").orderBy(h, F.col("uid"))
    return m.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n).select("segment", "uid")


def retarget_segments(hits: DataFrame, routes: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Last-seen membership where the route (path) fixes the segment; several routes may feed
    one segment. `routes` is (path, segment), a small catalog table."""
    rows = (
        hits.join(routes.select("path", F.col("segment").alias("route_segment")), "path")
        .select(F.col("route_segment").alias("segment"), hit_uid().alias("uid"), epoch_seconds("at_ms").alias("last_seen"))
        .filter(F.col("uid").isNotNull())
    )
    if prior is not None:
        rows = rows.unionByName(prior.select("segment", "uid", "last_seen"))
    return rows.groupBy("segment", "uid").agg(F.max("last_seen").alias("last_seen"))


def segment_affinity(membership: DataFrame) -> DataFrame:
    """(segment_a, segment_b, users_a, users_b, common, jaccard) of every two segments that share users.

    Users of equal segment sets are counted together before their pairs are listed, and pairs are
    added up in the tasks that list them. Segments are compared as written, a before b.
    """
    sets = user_segment_sets(membership).groupBy("segments").agg(F.count(F.lit(1)).alias("users"))
    first = sets.select("users", "segments", F.posexplode("segments").alias("at", "segment_a"))
    later = F.slice("segments", F.col("at") + 2, F.size("segments"))
    pairs = first.select("users", "segment_a", F.explode(later).alias("segment_b"))
    common = pairs.groupBy("segment_a", "segment_b").agg(F.sum("users").alias("common"))
    sizes = sets.select("users", F.explode("segments").alias("segment")).groupBy("segment").agg(F.sum("users").alias("users"))
    for side in ("a", "b"):
        common = common.join(sizes.select(F.col("segment").alias(f"segment_{side}"), F.col("users").alias(f"users_{side}")), f"segment_{side}")
    jaccard = F.col("common") / (F.col("users_a") + F.col("users_b") - F.col("common"))
    return common.select("segment_a", "segment_b", "users_a", "users_b", "common", jaccard.alias("jaccard"))


def segment_reach(hits: DataFrame) -> DataFrame:
    """(segment, day, hits, users): hits of every host and distinct users per segment and UTC day.

    Hits without a user add to hits only. Users are reduced first, so a hot segment is counted by
    many tasks.
    """
    named = hits.filter(F.col("segment") != F.lit(MISSING))
    by_user = named.groupBy("segment", epoch_day("at_ms").alias("day"), hit_uid().alias("uid")).agg(F.count(F.lit(1)).alias("hits"))
    return by_user.groupBy("segment", "day").agg(F.sum("hits").alias("hits"), F.count("uid").alias("users"))
