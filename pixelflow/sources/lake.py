"""The hit lake: rotated site-hit log files typed, screened and written partitioned twice.

Rotated files are named `node/tenant.table.enr.log.YYYYMMDD.EPOCH.gz`. The lake partition of
a line comes from its file name: the rotation day and the UTC hour of the rotation time, not
the event time. The lake is written date-first (day, hour, tenant) for time-range scans and
tenant-first (tenant, day, hour) for per-client exports; a load adds only lines that the lake
lacks, so re-ingesting a file never duplicates its lines.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelflow.functions.fields import null_if_dash
from pixelflow.functions.ids import hit_uid, uid_field_is_valid

#: Partition columns of each copy of the lake.
COPIES = {"date_first": ("day", "hour", "tenant"), "tenant_first": ("tenant", "day", "hour")}
LINE_KEY = ["src_file", "line_no"]
#: What follows the whole seconds of an ISO 8601 time: a fraction, if any, and the offset.
ISO_OFFSET = r"([.,][0-9]+)?(Z|[+-](0[0-9]|1[0-8])(:?[0-5][0-9])?)$"

LAKE_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("uid", T.StringType()),
        T.StructField("at_ms", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("pixel_id", T.StringType()),
        T.StructField("referer", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("tenant", T.StringType()),
    ]
)


def file_partition_columns(src_file="src_file") -> dict[str, F.Column]:
    """tenant, table_name, day, hour and rotated_at parsed from a rotated file's name."""
    name = F.substring_index(F.col(src_file), "/", -1)
    parts = F.split(name, r"\.")
    epoch = (F.get(parts, 5)).try_cast("long")
    return {
        "tenant": F.get(parts, 0),
        "table_name": F.get(parts, 1),
        "day": F.try_to_date(F.get(parts, 4), "yyyyMMdd"),
        "hour": F.pmod(F.floor(epoch / 3600), F.lit(24)).cast("int"),
        "rotated_at": epoch,
    }


def hit_file_partitions(hits: DataFrame) -> DataFrame:
    """One row per rotated file with the partition its lines belong to."""
    cols = file_partition_columns()
    return hits.select("src_file").distinct().select(
        "src_file", *[cols[c].alias(c) for c in ("tenant", "table_name", "day", "hour", "rotated_at")]
    )


def line_problem(checks=("bad_uid", "bad_client", "bad_time")) -> F.Column:
    """The first failing check of a hit line, or NULL when it can be typed."""
    tests = {
        "bad_uid": uid_field_is_valid("uid_got") & uid_field_is_valid("uid_set") & uid_field_is_valid("uid_reset"),
        "bad_client": F.col("client").rlike("^[0-9]+$"),
        "bad_time": F.col("time_iso").rlike(ISO_OFFSET)
        & F.try_to_timestamp(F.regexp_replace("time_iso", ISO_OFFSET, ""), F.lit("yyyy-MM-dd'T'HH:mm:ss")).isNotNull(),
    }
    out = F.lit(None).cast("string")
    for name in reversed(checks):
        out = F.when(~F.coalesce(tests[name], F.lit(False)), F.lit(name)).otherwise(out)
    return out


def quarantine_input(hits: DataFrame, checks=("bad_uid", "bad_client", "bad_time")) -> DataFrame:
    """Lines (repeats kept) that fail a check, with the first failing reason."""
    return hits.select("src_file", "line_no", line_problem(checks).alias("reason")).filter(F.col("reason").isNotNull())


def typed_hits(hits: DataFrame) -> DataFrame:
    """Distinct logged lines typed for the lake: partition columns, uid, `-` as NULL."""
    return type_hit_lines(hits).dropDuplicates(LINE_KEY)


def type_hit_lines(hits: DataFrame) -> DataFrame:
    """Every line typed for the lake, repeats kept; the lake drops them when it is written."""
    p = file_partition_columns()
    return hits.select(
        "src_file",
        "line_no",
        p["tenant"].alias("tenant"),
        p["day"].alias("day"),
        p["hour"].alias("hour"),
        hit_uid().alias("uid"),
        "at_ms",
        "host",
        "client",
        "collection",
        null_if_dash("segment").alias("segment"),
        null_if_dash("pixel_id").alias("pixel_id"),
        null_if_dash("referer").alias("referer"),
    )


def screen_hits(hits: DataFrame, checks=("bad_uid", "bad_client")) -> tuple[DataFrame, DataFrame]:
    """(typed good lines, quarantined lines with file, line and reason), repeats kept."""
    flagged = hits.withColumn("reason", line_problem(checks))
    good = type_hit_lines(flagged.filter(F.col("reason").isNull()))
    bad = flagged.filter(F.col("reason").isNotNull()).select("src_file", "line_no", "reason")
    return good, bad


def ingest_manifest(hits: DataFrame) -> DataFrame:
    """Per file: lines (repeats included), distinct lines, time range, late lines (more than a
    day before the rotation time) and the bytes of its lines as logged, tab-joined."""
    rotated_ms = file_partition_columns()["rotated_at"] * 1000
    line_bytes = F.octet_length(F.concat_ws("\t", *[F.col(c).cast("string") for c in hits.columns if c not in LINE_KEY]))
    return hits.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("line_no").alias("distinct_lines"),
        F.min("at_ms").alias("first_at_ms"),
        F.max("at_ms").alias("last_at_ms"),
        F.count_if(F.col("at_ms") < rotated_ms - F.lit(86_400_000)).alias("late_lines"),
        F.sum(line_bytes + 1).alias("bytes"),
    )


def lake_rows(typed: DataFrame) -> DataFrame:
    return typed.select(*[f.name for f in LAKE_SCHEMA.fields])


def write_lake(lines: DataFrame, root: str) -> None:
    """Adds typed lines, repeats allowed, to `root/date_first` and `root/tenant_first`, each once.

    A line that the lake already holds is not written again, so files of one partition can be
    loaded one by one, in any order, and a load that stopped half-way can simply run again. Only
    the days of the given lines are compared. The second copy is filled from the first, which
    also gives it what an earlier, interrupted load still owes it.
    """
    spark = lines.sparkSession
    days = [r["day"] for r in lines.select("day").distinct().collect()]
    same_days = F.col("day").isin([d for d in days if d is not None]) | F.col("day").isNull()
    _append_new(lines.dropDuplicates(LINE_KEY), root, "date_first", same_days)
    if days:
        _append_new(read_lake(spark, root, "date_first").filter(same_days), root, "tenant_first", same_days)


def _append_new(lines: DataFrame, root: str, order: str, same_days: F.Column) -> None:
    """Appends the lines that this copy of the lake lacks; the rebalance hint lets adaptive
    execution split a hot partition across writers and merge small ones."""
    try:
        held = read_lake(lines.sparkSession, root, order).filter(same_days)
        lines = lines.join(held.select(*LINE_KEY), LINE_KEY, "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    keys = COPIES[order]
    lake_rows(lines).hint("rebalance", *keys).write.mode("append").partitionBy(*keys).parquet(f"{root.rstrip('/')}/{order}")


def read_lake(spark: SparkSession, root: str, order: str = "date_first") -> DataFrame:
    """One copy of the lake with its partition columns typed; filters on them prune folders."""
    path = f"{root.rstrip('/')}/{order}"
    return spark.read.schema(LAKE_SCHEMA).option("basePath", path).parquet(path)
