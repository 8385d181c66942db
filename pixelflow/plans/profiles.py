"""Profile jobs: exports of membership into the profile store and partner feed imports."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelflow.operators import profile_runs as runs
from pixelflow.operators import profiles as pr
from pixelflow.operators import segments as seg
from pixelflow.plans.common import AS_OF, membership
from pixelflow.plans.experiments import COOKIE_UID_SQL
from pixelflow.plans.segments import ACTIVE_MEMBERS_SQL, USER_SEGMENT_SETS_SQL
from pixelflow.sources.state import append_ledger, latest_state, new_path, read_ledger, save_state, snapshot, write_snapshot
from pixelflow.sources.tables import read_table

REGIONS = ("r1", "r2")
#: The hourly runs of March 2025, epoch seconds.
FIRST_RUN, LAST_RUN = 1_740_790_800, 1_743_379_200


def repair_profiles(spark: SparkSession, root: str) -> DataFrame:
    return pr.repair_profiles(read_table(spark, root, "stored_profile"))


def merge_profiles(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    incoming = seg.user_segment_sets(seg.active_members(membership(spark, root), as_of, seg.MONTH))
    return pr.merge_profiles(incoming, repair_profiles(spark, root))


def publish(changed: DataFrame, regions=REGIONS) -> DataFrame:
    """Writes the changed profiles once per target region; returns what was published."""
    spark = changed.sparkSession
    docs = snapshot(pr.publish_profiles(changed, regions), "publish/batch")
    for region in regions:
        docs.filter(docs["region"] == region).write.parquet(new_path(spark, f"publish/{region}"))
    return docs


def _export(spark: SparkSession, root: str, seconds: int, load: str, as_of: int, resume: bool) -> DataFrame:
    """Archive active members, merge them into the store, publish changes, append the ledger."""
    archive = latest_state(spark, "archive", root) if resume else None
    store = latest_state(spark, "profiles", root) if resume else None
    active = snapshot(seg.active_members(membership(spark, root), as_of, seconds), "active")
    save_state(seg.archive_members(archive, active, as_of), "archive", root)
    stored = repair_profiles(spark, root) if store is None else pr.as_repaired(store)
    merged = snapshot(pr.merge_profiles(seg.user_segment_sets(active), stored), "merged")
    save_state(pr.profile_store(stored, merged), "profiles", root)
    changed = pr.changed_profiles(merged)
    publish(changed)
    append_ledger(pr.load_stats(merged, load, as_of), "profile_loads")
    return changed


def hourly_profile_export(spark: SparkSession, root: str, as_of: int = AS_OF, resume: bool = False) -> DataFrame:
    """Members of the hour before `as_of` into the profile store; returns the changed profiles.

    With `resume`, the store and the archive are those that the last export left; else the
    export starts from the stored profiles in `root` and an empty archive.
    """
    return _export(spark, root, seg.HOUR, "hourly", as_of, resume)


def daily_profile_export(spark: SparkSession, root: str, as_of: int = AS_OF, resume: bool = False) -> DataFrame:
    """Members of the 30 days before `as_of` into the profile store, as the hourly export does."""
    return _export(spark, root, seg.MONTH, "daily", as_of, resume)


BACKFILL_LEDGER = "profile_backfill"


def finished_runs(spark: SparkSession, root: str, first_run: int) -> list:
    """The finished loads of a backfill that began with `first_run`, in order: (last_run, changes, profiles, archive)."""
    ledger = read_ledger(spark, BACKFILL_LEDGER)
    if ledger is None:
        return []
    return ledger.filter((F.col("source") == root.rstrip("/")) & (F.col("first_run") == first_run)).orderBy("last_run").collect()


def profile_export_backfill(
    spark: SparkSession, root: str, first_run: int = FIRST_RUN, last_run: int = LAST_RUN, runs_at_once: int = 168
) -> DataFrame:
    """The hourly export of every hour from `first_run` to `last_run`; returns each run's changed profiles.

    The first run starts from the stored profiles and an empty archive, every other one from what
    the run before left. `runs_at_once` runs are computed in one pass, which gives the same rows as
    one by one. Each pass writes the changes of its runs, the profile store and the archive, then a
    line in a ledger. A backfill that was stopped goes on after the last pass in there, whatever
    else an unfinished one has written. `profiles_after` gives the store after any single run.
    """
    done = finished_runs(spark, root, first_run)
    hits, start = read_table(spark, root, "site_hit"), done[-1]["last_run"] + seg.HOUR if done else first_run
    for begin in range(start, last_run + 1, runs_at_once * seg.HOUR):
        end = min(begin + (runs_at_once - 1) * seg.HOUR, last_run - (last_run - begin) % seg.HOUR)
        stored = spark.read.parquet(done[-1]["profiles"]) if done else repair_profiles(spark, root)
        visits = snapshot(runs.visits_by_run(hits, begin, end), "run_visits")
        merged = snapshot(runs.merge_runs(visits, stored), "merged_runs")
        changes = write_snapshot(pr.changed_profiles(merged), "profile_changes")
        profiles = write_snapshot(runs.store_after(stored, spark.read.parquet(changes)), "profiles")
        archived = visits.groupBy("segment", "uid").agg(F.max("run").alias("archived_at"))
        if done:
            archived = archived.unionByName(spark.read.parquet(done[-1]["archive"]))
        archive = write_snapshot(archived.groupBy("segment", "uid").agg(F.max("archived_at").alias("archived_at")), "archive")
        every_run = spark.range(begin, end + 1, seg.HOUR).withColumnRenamed("id", "as_of")
        append_ledger(runs.run_stats(merged, every_run, "hourly"), "profile_loads")
        line = (root.rstrip("/"), first_run, end, changes, profiles, archive, time.time_ns())
        columns = "source string, first_run long, last_run long, changes string, profiles string, archive string, written_ns long"
        append_ledger(spark.createDataFrame([line], columns), BACKFILL_LEDGER)
        done = finished_runs(spark, root, first_run)
    return spark.read.parquet(*[row["changes"] for row in done]).filter(F.col("as_of") <= last_run)


def profiles_after(spark: SparkSession, root: str, as_of: int, first_run: int = FIRST_RUN) -> DataFrame:
    """(uid, segments) of the whole store as the backfill's run at `as_of` left it."""
    changes = spark.read.parquet(*[row["changes"] for row in finished_runs(spark, root, first_run)])
    return runs.store_after(repair_profiles(spark, root), changes.filter(F.col("as_of") <= as_of)).select("uid", "segments")


def publish_profiles(spark: SparkSession, root: str, regions=REGIONS, as_of: int = AS_OF) -> DataFrame:
    """The daily export's changed profiles as published to every region."""
    return publish(pr.changed_profiles(merge_profiles(spark, root, as_of)), regions)


def read_audience_feed(spark: SparkSession, root: str) -> DataFrame:
    return pr.read_audience_feed(read_table(spark, root, "audience_feed"))


def import_audience(spark: SparkSession, root: str, party: str = "tp", owner: str = "1") -> DataFrame:
    return pr.import_audience(read_table(spark, root, "audience_feed"), party, owner)


def audience_feed_import(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """Merges the partner feed into the store as third-party segments; returns what changed."""
    feed = read_table(spark, root, "audience_feed")
    repaired = repair_profiles(spark, root)
    merged = snapshot(pr.merge_profiles(pr.import_audience(feed, "tp", "1"), repaired), "merged")
    write_snapshot(pr.profile_store(repaired, merged), "profiles")
    append_ledger(pr.load_stats(merged, "feed", as_of, pr.undecodable_cookies(feed)), "profile_loads")
    return pr.changed_profiles(merged)


def relabel_party(spark: SparkSession, root: str) -> DataFrame:
    feed_users = pr.import_audience(read_table(spark, root, "audience_feed"))
    return pr.relabel_party(repair_profiles(spark, root), feed_users)


def load_stats(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """Ledger rows of the daily membership load and the partner feed load."""
    feed = read_table(spark, root, "audience_feed")
    repaired = repair_profiles(spark, root)
    daily = pr.load_stats(merge_profiles(spark, root, as_of), "daily", as_of)
    fed = pr.load_stats(pr.merge_profiles(pr.import_audience(feed), repaired), "feed", as_of, pr.undecodable_cookies(feed))
    rows = snapshot(daily.unionByName(fed), "ledger_rows")
    append_ledger(rows, "profile_loads")
    return rows


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the log tables registered as views under their own names.

# Distinct (cookie, segment id) pairs of the partner feed, ids trimmed, empty ones dropped.
READ_AUDIENCE_FEED_SQL = r"""
SELECT DISTINCT cookie, t AS segment_id FROM (
  SELECT cookie, regexp_replace(unnest(string_split(segments, ',')), '^\s+|\s+$', '', 'g') AS t FROM audience_feed
) WHERE t <> ''
"""

# Feed segments re-keyed to uids as third-party segment names of owner 1.
IMPORT_AUDIENCE_SQL = f"""
WITH d AS (SELECT {COOKIE_UID_SQL.format(c="cookie")} AS uid, segment_id FROM ({READ_AUDIENCE_FEED_SQL}))
SELECT uid, list_sort(list(DISTINCT segment_id || ':tp:1')) AS segments FROM d WHERE uid IS NOT NULL GROUP BY uid
"""

_RETRY = "replace(segments_json, '''', '\"')"

# The stored profile table cleaned: strict JSON array, else single quotes replaced, else empty.
REPAIR_PROFILES_SQL = f"""
WITH p AS (
  SELECT uid_key AS uid, segments_json AS s,
         CASE WHEN json_valid(segments_json) AND json_type(segments_json) = 'ARRAY'
              THEN from_json(segments_json, '["VARCHAR"]') END AS strict,
         CASE WHEN json_valid({_RETRY}) AND json_type({_RETRY}) = 'ARRAY'
              THEN from_json({_RETRY}, '["VARCHAR"]') END AS retry
  FROM stored_profile WHERE uid_key <> '{pr.STATUS_ROW}'
), t AS (
  SELECT *, CASE WHEN s IS NULL OR trim(s) = '' OR trim(s) = 'null' OR len(strict) = 0 THEN 'empty'
                 WHEN strict IS NOT NULL THEN 'ok' WHEN retry IS NOT NULL THEN 'repaired' ELSE 'malformed' END AS status
  FROM p
)
SELECT uid,
       CASE WHEN status IN ('ok', 'repaired')
            THEN list_sort(list_distinct(list_filter(coalesce(strict, retry), lambda x: x IS NOT NULL)))
            ELSE []::VARCHAR[] END AS segments,
       status
FROM t
"""

def merge_sql(incoming: str) -> str:
    """SQL merging (uid, segments) rows of `incoming` into the repaired store, with outcomes."""
    return f"""
WITH inc AS ({incoming}), rep AS ({REPAIR_PROFILES_SQL}),
m AS (
  SELECT i.uid, coalesce(r.segments, []::VARCHAR[]) AS old, r.status,
         list_sort(list_distinct(list_concat(coalesce(r.segments, []::VARCHAR[]), i.segments))) AS merged
  FROM inc i LEFT JOIN rep r ON r.uid = i.uid
)
SELECT uid, merged AS segments,
       CASE WHEN status IS NULL OR status = 'empty' THEN 'new' WHEN status = 'malformed' THEN 'malformed'
            WHEN len(merged) = len(old) THEN 'same' ELSE 'updated' END AS outcome
FROM m
"""


# Incoming 30-day segment sets merged into the repaired store, with each merge's outcome.
MERGE_PROFILES_SQL = merge_sql(USER_SEGMENT_SETS_SQL)

# Profiles the daily export changes: members of the last 30 days merged into the store.
DAILY_PROFILE_EXPORT_SQL = f"SELECT * FROM ({MERGE_PROFILES_SQL}) WHERE outcome <> 'same'"

# Profiles the hourly export changes: members of the last hour merged into the store.
HOURLY_PROFILE_EXPORT_SQL = f"""
SELECT * FROM ({merge_sql(f"SELECT uid, list_sort(list(DISTINCT segment)) AS segments FROM ({ACTIVE_MEMBERS_SQL}) GROUP BY uid")})
WHERE outcome <> 'same'
"""

# Profiles the partner feed changes, its segments named third party of owner 1.
AUDIENCE_FEED_IMPORT_SQL = f"SELECT * FROM ({merge_sql(IMPORT_AUDIENCE_SQL)}) WHERE outcome <> 'same'"

_REGIONS = ", ".join(f"('{r}')" for r in REGIONS)

# The daily export's changed profiles as compact JSON documents for every region.
PUBLISH_PROFILES_SQL = f"""
SELECT g.region, d.uid, '{pr.PROFILE_TYPE}' AS type_tag, to_json(d.segments)::VARCHAR AS doc
FROM ({DAILY_PROFILE_EXPORT_SQL}) d CROSS JOIN (VALUES {_REGIONS}) g(region)
"""

# Stored sets of feed users holding a first-party label, rewritten to third party.
RELABEL_PARTY_SQL = f"""
WITH rep AS ({REPAIR_PROFILES_SQL}), feed AS ({IMPORT_AUDIENCE_SQL})
SELECT r.uid, list_sort(list_distinct(list_transform(r.segments, lambda x: trim(replace(x, ':fp:', ':tp:'))))) AS segments
FROM rep r WHERE r.uid IN (SELECT uid FROM feed) AND len(list_filter(r.segments, lambda x: contains(x, ':fp:'))) > 0
"""


def _ledger(load: str, merged: str, undecodable: str) -> str:
    return f"""
SELECT '{load}' AS load, {AS_OF}::BIGINT AS as_of,
       count(*) FILTER (WHERE outcome = 'new')::BIGINT AS new,
       count(*) FILTER (WHERE outcome = 'updated')::BIGINT AS updated,
       count(*) FILTER (WHERE outcome = 'same')::BIGINT AS same,
       count(*) FILTER (WHERE outcome = 'malformed')::BIGINT AS malformed,
       count(*) FILTER (WHERE outcome IN ('new', 'updated', 'malformed'))::BIGINT AS written,
       ({undecodable})::BIGINT AS undecodable
FROM ({merged})"""


# Ledger rows of the daily membership load and of the partner feed load.
LOAD_STATS_SQL = (
    _ledger("daily", MERGE_PROFILES_SQL, "0")
    + "\nUNION ALL"
    + _ledger(
        "feed",
        merge_sql(IMPORT_AUDIENCE_SQL),
        f"SELECT count(DISTINCT cookie) FROM audience_feed WHERE ({COOKIE_UID_SQL.format(c='cookie')}) IS NULL",
    )
)

# Every run and user with the segments seen up to then, kept where the set grew or was first written.
PROFILE_EXPORT_BACKFILL_SQL = rf"""
WITH hit AS (
  SELECT segment, at_ms // 1000 AS t,
         upper(regexp_replace(CASE WHEN uid_got <> '-' THEN uid_got ELSE nullif(uid_set, '-') END, '^ruid=', '')) AS uid
  FROM site_hit WHERE segment <> '-' AND host = 'px.adsnet.test'
), seen AS (
  SELECT DISTINCT r AS as_of, uid, segment FROM hit JOIN range({FIRST_RUN}, {LAST_RUN} + 1, 3600) runs(r) ON t BETWEEN r - 3600 AND r
  WHERE uid IS NOT NULL
), rep AS ({REPAIR_PROFILES_SQL}), later AS (
  SELECT s.as_of, s.uid, list(DISTINCT e.segment) AS now, coalesce(list(DISTINCT e.segment) FILTER (e.as_of < s.as_of), []) AS before
  FROM (SELECT DISTINCT as_of, uid FROM seen) s JOIN seen e ON e.uid = s.uid AND e.as_of <= s.as_of GROUP BY ALL
), merged AS (
  SELECT as_of, l.uid, list_sort(list_distinct(list_concat(coalesce(segments, []), now))) AS segments,
         CASE WHEN len(before) = 0 AND coalesce(status, 'empty') = 'empty' THEN 'new'
              WHEN len(before) = 0 AND status = 'malformed' THEN 'malformed'
              WHEN len(list_distinct(list_concat(coalesce(segments, []), now)))
                 > len(list_distinct(list_concat(coalesce(segments, []), before))) THEN 'updated' ELSE 'same' END AS outcome
  FROM later l LEFT JOIN rep ON rep.uid = l.uid
)
SELECT * FROM merged WHERE outcome <> 'same'
"""
