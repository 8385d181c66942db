"""User profiles: repair of the stored table, set-union merges, partner feed imports, ledgers.

A profile is a uid with a sorted, distinct array of segment names. Merges only ever add
segments, so re-running a merge with the same input changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelflow.functions.ids import cookie_to_uid

STATUS_ROW = "LAST_WRITE"
PROFILE_TYPE = "SS"
OUTCOMES = ("new", "updated", "same", "malformed")
_ARRAY = T.ArrayType(T.StringType())
_STRICT = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def _sorted_set(c) -> F.Column:
    return F.array_sort(F.array_distinct(c))


def _string_array(text) -> F.Column:
    """The text as a JSON array of strings; null if any of it is something else."""
    marked = F.regexp_replace(text, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "\x01")
    outline = F.regexp_replace(marked, r"[ \t\r\n]+", "")
    whole = (outline == "[]") | (outline.endswith("\x01]") & (F.replace(outline, F.lit("\x01,"), F.lit("")) == "[\x01]"))
    return F.when(whole, F.from_json(text, _ARRAY, _STRICT))


def repair_profiles(stored: DataFrame) -> DataFrame:
    """(uid, segments, status) per stored profile, the status row skipped.

    Strict JSON gives `ok`; failing that, the text with every `'` made `"` gives `repaired`;
    empty text, `[]` and JSON `null` give `empty`; anything else is `malformed`. Malformed and
    empty rows carry an empty array.
    """
    s = F.col("segments_json")
    strict = _string_array(s)
    retry = _string_array(F.replace(s, F.lit("'"), F.lit('"')))
    is_empty = s.isNull() | (F.trim(s) == F.lit("")) | (F.trim(s) == F.lit("null")) | (F.size(strict) == 0)
    status = (
        F.when(is_empty, F.lit("empty"))
        .when(strict.isNotNull(), F.lit("ok"))
        .when(retry.isNotNull(), F.lit("repaired"))
        .otherwise(F.lit("malformed"))
    )
    parsed = F.coalesce(strict, retry, F.array().cast(_ARRAY))
    segments = F.when(status.isin("ok", "repaired"), _sorted_set(F.filter(parsed, lambda x: x.isNotNull()))).otherwise(
        F.array().cast(_ARRAY)
    )
    return stored.filter(F.col("uid_key") != F.lit(STATUS_ROW)).select(
        F.col("uid_key").alias("uid"), segments.alias("segments"), status.alias("status")
    )


def merge_profiles(incoming: DataFrame, repaired: DataFrame) -> DataFrame:
    """Set union of incoming and stored segments for every incoming uid, with the outcome.

    `new` when nothing (or an empty set) was stored, `malformed` when the stored text could
    not be parsed, `same` when the union adds nothing, else `updated`.
    """
    j = incoming.select("uid", F.col("segments").alias("inc")).join(
        repaired.select("uid", F.col("segments").alias("old"), "status"), "uid", "left"
    )
    old = F.coalesce(F.col("old"), F.array().cast(_ARRAY))
    union = _sorted_set(F.concat(old, F.col("inc")))
    outcome = (
        F.when(F.col("status").isNull() | (F.col("status") == F.lit("empty")), F.lit("new"))
        .when(F.col("status") == F.lit("malformed"), F.lit("malformed"))
        .when(F.size(union) == F.size(old), F.lit("same"))
        .otherwise(F.lit("updated"))
    )
    return j.select("uid", union.alias("segments"), outcome.alias("outcome"))


def changed_profiles(merged: DataFrame) -> DataFrame:
    """Merged profiles that must be written: every outcome but `same`."""
    return merged.filter(F.col("outcome") != F.lit("same"))


def profile_store(repaired: DataFrame, merged: DataFrame) -> DataFrame:
    """The new store: merged profiles replace their stored rows, other stored rows stay.

    Stored malformed rows that were not merged keep their empty set.
    """
    kept = repaired.join(merged.select("uid"), "uid", "left_anti").select("uid", "segments")
    return kept.unionByName(merged.select("uid", "segments"))


def as_repaired(store: DataFrame) -> DataFrame:
    """A profile store in the form that `repair_profiles` gives stored texts."""
    return store.select("uid", "segments", F.when(F.size("segments") > 0, F.lit("ok")).otherwise(F.lit("empty")).alias("status"))


def publish_profiles(changed: DataFrame, regions: Sequence[str], type_tag: str = PROFILE_TYPE) -> DataFrame:
    """(region, uid, type_tag, doc) for every changed profile and target region; doc is a
    compact JSON array of the sorted segments."""
    docs = changed.filter(F.col("outcome") != F.lit("same")).select(
        "uid", F.lit(type_tag).alias("type_tag"), F.to_json(F.col("segments")).alias("doc")
    )
    return docs.withColumn("region", F.explode(F.array(*[F.lit(r) for r in regions]))).select(
        "region", "uid", "type_tag", "doc"
    )


def read_audience_feed(feed: DataFrame) -> DataFrame:
    """One row per distinct (cookie, segment_id) of partner feed lines.

    Segment ids are comma-separated; each is trimmed of white space including newlines, and
    empty ones are dropped.
    """
    tokens = F.transform(F.split(F.col("segments"), ","), lambda t: F.regexp_replace(t, r"^\s+|\s+$", ""))
    return (
        feed.select("cookie", F.explode(F.filter(tokens, lambda t: t != F.lit(""))).alias("segment_id"))
        .distinct()
    )


def import_audience(feed: DataFrame, party: str = "tp", owner: str = "1") -> DataFrame:
    """Feed re-keyed to uids: (uid, sorted distinct `<id>:<party>:<owner>` segments).

    Lines whose cookie does not decode to a 16-byte uid are dropped.
    """
    pairs = read_audience_feed(feed).withColumn("uid", cookie_to_uid("cookie")).filter(F.col("uid").isNotNull())
    return pairs.groupBy("uid").agg(
        F.array_sort(F.collect_set(F.concat_ws(":", F.col("segment_id"), F.lit(party), F.lit(owner)))).alias("segments")
    )


def undecodable_cookies(feed: DataFrame) -> DataFrame:
    """Distinct feed cookie texts that are not a valid uid."""
    return feed.select("cookie").distinct().filter(cookie_to_uid("cookie").isNull())


def relabel_party(repaired: DataFrame, feed_users: DataFrame) -> DataFrame:
    """Stored sets of feed users holding a first-party label, rewritten to third party."""
    touched = repaired.join(feed_users.select("uid"), "uid", "left_semi").filter(
        F.exists("segments", lambda x: x.contains(":fp:"))
    )
    relabelled = F.transform("segments", lambda x: F.regexp_replace(F.replace(x, F.lit(":fp:"), F.lit(":tp:")), r"^\s+|\s+$", ""))
    return touched.select("uid", _sorted_set(relabelled).alias("segments"))


def load_stats(merged: DataFrame, load: str, as_of: int, undecodable: DataFrame | None = None) -> DataFrame:
    """One ledger row of a profile load: counts per outcome, written, undecodable cookies."""
    counts = merged.agg(*[F.count_if(F.col("outcome") == F.lit(o)).alias(o) for o in OUTCOMES])
    if undecodable is None:
        counts = counts.withColumn("undecodable", F.lit(0).cast("long"))
    else:
        counts = counts.withColumn("undecodable", undecodable.select(F.count(F.lit(1))).scalar())
    return counts.select(
        F.lit(load).alias("load"),
        F.lit(as_of).cast("long").alias("as_of"),
        *[F.col(o).cast("long") for o in ("new", "updated", "same", "malformed")],
        (F.col("new") + F.col("updated") + F.col("malformed")).cast("long").alias("written"),
        F.col("undecodable").cast("long"),
    )
