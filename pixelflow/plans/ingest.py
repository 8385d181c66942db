"""Ingest jobs: rotated hit files into the partitioned hit lake."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelflow.functions.fields import unescape_field
from pixelflow.session import work_dir
from pixelflow.sources import archive, lake
from pixelflow.sources.state import append_ledger, quarantine, read_ledger, snapshot, write_snapshot
from pixelflow.sources.tables import read_table, table_path


LAKE_COLUMNS = ("src_file", "line_no", "day", "hour", "tenant", "uid", "at_ms", "segment")
INGEST_COLUMNS = (
    "src_file", "line_no", "tenant", "day", "hour", "uid", "at_ms",
    "host", "client", "collection", "segment", "pixel_id", "referer",
)


def lake_root(spark: SparkSession, root: str) -> str:
    """The lake fed from one input root; re-runs over the same input reuse it."""
    tag = hashlib.md5(table_path(root, "site_hit").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/pixelflow/lake/{tag}"


def hit_file_partitions(spark: SparkSession, root: str) -> DataFrame:
    return lake.hit_file_partitions(read_table(spark, root, "site_hit"))


def quarantine_input(spark: SparkSession, root: str) -> DataFrame:
    return lake.quarantine_input(read_table(spark, root, "site_hit"))


def ingest_manifest(spark: SparkSession, root: str) -> DataFrame:
    return lake.ingest_manifest(read_table(spark, root, "site_hit")).drop("bytes")


def write_hit_lake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Adds every distinct hit line to both lake copies and reads the date-first copy back."""
    out = out or lake_root(spark, root) + "/all"
    lake.write_lake(lake.type_hit_lines(read_table(spark, root, "site_hit")), out)
    return lake.read_lake(spark, out).select(*LAKE_COLUMNS)


def hit_log_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Types newly rotated hit logs, quarantines bad lines, adds the others to the lake in both
    orders and lists the files in the manifest; returns all good lines of the lake.

    Files in the manifest were loaded whole by an earlier run and are left out.
    """
    out = out or lake_root(spark, root) + "/screened"
    hits = read_table(spark, root, "site_hit")
    loaded = read_ledger(spark, "ingest_manifest")
    if loaded is not None:
        hits = hits.join(loaded.filter(F.col("lake") == F.lit(out)).select("src_file"), "src_file", "left_anti")
        if hits.isEmpty():
            return lake.read_lake(spark, out).select(*INGEST_COLUMNS)
    manifest = snapshot(lake.ingest_manifest(hits).withColumn("lake", F.lit(out)), "ingest_manifest")
    good, bad = lake.screen_hits(hits)
    quarantine(bad, "site_hit")
    lake.write_lake(good, out)
    append_ledger(manifest, "ingest_manifest")
    return lake.read_lake(spark, out).select(*INGEST_COLUMNS)


def load_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """Loads an archive of gzip logs with escaped lines; returns (path, status, lines, bytes) of every file.

    The loaded lines are written with their path and number. Damaged files are listed in the
    quarantine with a reason, and none of their lines is loaded.
    """
    loaded = snapshot(archive.read_archive(spark, archive_root).withColumn("line", unescape_field("line")), "archive")
    write_snapshot(loaded.filter("line_no IS NOT NULL").drop("reason"), "archive_lines")
    quarantine(loaded.filter("reason IS NOT NULL").select("path", "reason"), "archive")
    return archive.archive_files(loaded)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the log tables registered as views under their own names.

# Lake partition of each rotated file, from its name.
HIT_FILE_PARTITIONS_SQL = """
WITH f AS (
  SELECT DISTINCT src_file, string_split(regexp_replace(src_file, '^.*/', ''), '.') AS p FROM site_hit
)
SELECT src_file, p[1] AS tenant, p[2] AS table_name, try_strptime(p[5], '%Y%m%d')::DATE AS day,
       ((TRY_CAST(p[6] AS BIGINT) // 3600) % 24)::INTEGER AS hour, TRY_CAST(p[6] AS BIGINT) AS rotated_at
FROM f
"""

_HIT_UID = "upper(regexp_replace(CASE WHEN uid_got <> '-' THEN uid_got ELSE nullif(uid_set, '-') END, '^ruid=', ''))"

# One lake row per distinct logged line; repeated lines are exact copies.
WRITE_HIT_LAKE_SQL = f"""
SELECT DISTINCT h.src_file, h.line_no, f.day, f.hour, f.tenant, {_HIT_UID} AS uid, h.at_ms,
       nullif(h.segment, '-') AS segment
FROM site_hit h JOIN ({HIT_FILE_PARTITIONS_SQL}) f ON f.src_file = h.src_file
"""

# Lines, distinct lines, time range and late lines per rotated file.
INGEST_MANIFEST_SQL = """
SELECT src_file, count(*)::BIGINT AS lines, count(DISTINCT line_no)::BIGINT AS distinct_lines,
       min(at_ms) AS first_at_ms, max(at_ms) AS last_at_ms,
       count(*) FILTER (WHERE at_ms < TRY_CAST(split_part(regexp_replace(src_file, '^.*/', ''), '.', 6) AS BIGINT) * 1000
                                      - 86400000)::BIGINT AS late_lines
FROM site_hit GROUP BY src_file
"""

_UID_OK = "({c} = '-' OR regexp_full_match({c}, 'ruid=[0-9A-Fa-f]{{32}}'))"

# Lines that cannot be typed, with the first failing check, repeats kept. A time must carry
# its offset as `Z`, `+hh`, `+hhmm` or `+hh:mm`.
QUARANTINE_INPUT_SQL = f"""
SELECT * FROM (
  SELECT src_file, line_no,
         CASE WHEN NOT ({_UID_OK.format(c="uid_got")} AND {_UID_OK.format(c="uid_set")} AND {_UID_OK.format(c="uid_reset")})
                THEN 'bad_uid'
              WHEN NOT regexp_full_match(client, '[0-9]+') THEN 'bad_client'
              WHEN NOT regexp_full_match(time_iso, '.*T.*(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)')
                   OR try_strptime(regexp_replace(regexp_replace(time_iso, 'Z$', '+00:00'), '[.,][0-9]+', ''), '%Y-%m-%dT%H:%M:%S%z') IS NULL
                THEN 'bad_time' END AS reason
  FROM site_hit
) WHERE reason IS NOT NULL
"""

_UIDS_OK = " AND ".join(_UID_OK.format(c=c) for c in ("uid_got", "uid_set", "uid_reset"))

# The typed good lines of an ingest, once per logged line.
HIT_LOG_INGEST_SQL = f"""
SELECT DISTINCT h.src_file, h.line_no, f.tenant, f.day, f.hour, {_HIT_UID} AS uid, h.at_ms, h.host, h.client,
       h.collection, nullif(h.segment, '-') AS segment, nullif(h.pixel_id, '-') AS pixel_id,
       nullif(h.referer, '-') AS referer
FROM site_hit h JOIN ({HIT_FILE_PARTITIONS_SQL}) f ON f.src_file = h.src_file
WHERE {_UIDS_OK} AND regexp_full_match(h.client, '[0-9]+')
"""
