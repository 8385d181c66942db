"""Reach and data-quality monitoring: sync error counts and alerts, invalid-cookie alerts,
conversion touch counts, error-log typing and bid-request panels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelflow.functions.fields import MISSING, date_of_text, hour_start, strip_label
from pixelflow.functions.ids import cookie_to_uid

# Tolerated responses per feed and hour for each sync error code; other codes never alert.
SYNC_ERROR_LIMITS = {1: 1000, 2: 1, 3: 8000, 4: 1, 5: 50}
INVALID_UID_TEXT = "client sent invalid userid cookie"
INVALID_UID_LIMIT = 5000
PANEL_EXCHANGES = ("adx", "rbx")


def sync_error_counts(responses: DataFrame) -> DataFrame:
    """Responses per (feed, hour_start, numeric error code), repeats counted."""
    code = (strip_label("error", "ERROR: ")).try_cast("int")
    return (
        responses.select("feed", hour_start("at_ms").alias("hour_start"), code.alias("code"))
        .filter(F.col("code").isNotNull())
        .groupBy("feed", "hour_start", "code")
        .agg(F.count(F.lit(1)).alias("responses"))
    )


def scaled_limits(factor: float = 1.0, limits: Mapping[int, int] = SYNC_ERROR_LIMITS) -> dict[int, int]:
    """Each code's limit times `factor`, floored, computed exactly in decimal."""
    f = Decimal(str(factor))
    return {int(c): int((Decimal(v) * f).to_integral_value(rounding=ROUND_FLOOR)) for c, v in limits.items()}


def error_limits(spark, factor: float = 1.0, limits: Mapping[int, int] = SYNC_ERROR_LIMITS) -> DataFrame:
    """(code, allowed) as a small table, one row per known error code."""
    rows = list(scaled_limits(factor, limits).items())
    return spark.createDataFrame(rows, T.StructType([T.StructField("code", T.IntegerType()), T.StructField("allowed", T.LongType())]))


def sync_error_alerts(counts: DataFrame, limits: DataFrame) -> DataFrame:
    """Every count with its limit (NULL for unknown codes) and whether it is strictly above."""
    return counts.join(limits, "code", "left").select(
        "feed",
        "hour_start",
        "code",
        "responses",
        "allowed",
        F.coalesce(F.col("responses") > F.col("allowed"), F.lit(False)).alias("alert"),
    )


def error_log_table(errors: DataFrame) -> DataFrame:
    """Web-server error lines as (node, logged_at UTC, level, message, invalid_uid)."""
    line = F.col("line")
    stamp = F.try_to_timestamp(F.concat(F.substring(line, 1, 19), F.lit(" +0000")), F.lit("yyyy/MM/dd HH:mm:ss Z"))
    level = F.regexp_extract(line, r"\[([^\]]*)\]", 1)
    cut = F.instr(line, "] ")
    return errors.select(
        "node",
        stamp.alias("logged_at"),
        F.when(level != F.lit(""), level).alias("level"),
        F.when(cut > 0, F.expr("substr(line, instr(line, '] ') + 2)")).alias("message"),
        line.contains(INVALID_UID_TEXT).alias("invalid_uid"),
    )


def invalid_id_alerts(errors: DataFrame, limit: int = INVALID_UID_LIMIT) -> DataFrame:
    """Daily count of invalid-uid-cookie lines (exact, case-sensitive text) and the alert."""
    return (
        errors.filter(F.col("line").contains(INVALID_UID_TEXT))
        .groupBy(date_of_text("line", "yyyy/MM/dd").alias("day"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("alert", F.col("lines") > F.lit(limit))
    )


def cleanse_conversion_cookies(conversions: DataFrame, keep: Sequence[str] = ("conv_id",)) -> DataFrame:
    """The columns `keep` and impression (`its*`) and click (`cts*`) touch pieces of conversion cookie headers.

    Headers split on `; `; pieces ending `==`, without exactly one `=`, or with another name
    are dropped. Duplicates are kept; piece_no is the 0-based position in the header.
    """
    pieces = conversions.filter(F.col("cookies") != F.lit(MISSING)).select(
        *keep, F.posexplode(F.split(F.col("cookies"), "; ")).alias("piece_no", "piece")
    )
    name = F.substring_index("piece", "=", 1)
    one_eq = F.size(F.split("piece", "=")) == 2
    touch = F.when(name.startswith("its"), F.lit("impression")).when(name.startswith("cts"), F.lit("click"))
    return pieces.filter(one_eq & ~F.col("piece").endswith("==") & touch.isNotNull()).select(
        *keep,
        F.col("piece_no").cast("int"),
        touch.alias("touch"),
        name.alias("name"),
        F.substring_index("piece", "=", -1).alias("value"),
    )


def conversion_touch_counts(conversions: DataFrame) -> DataFrame:
    """Touch pieces and contributing conversions per (campaign, day of the written time)."""
    dated = conversions.select(
        "conv_id",
        "cookies",
        F.when(F.col("campaign_id") != F.lit(MISSING), F.col("campaign_id")).alias("campaign_id"),
        F.try_to_date(F.substring_index("time_iso", "T", 1), "yyyy-MM-dd").alias("day"),
    )
    touches = cleanse_conversion_cookies(dated, ("conv_id", "campaign_id", "day"))
    return touches.groupBy("campaign_id", "day").agg(
        F.count(F.lit(1)).alias("touches"), F.countDistinct("conv_id").alias("conversions")
    )


def panel_requests(panel: DataFrame, bids: DataFrame, exchanges: Sequence[str] = PANEL_EXCHANGES) -> DataFrame:
    """Bid requests of the given exchanges whose decoded cookie is a panel user:
    (exchange, uid, src_hour). The panel is small, so it prunes the bid log before counting."""
    return (
        bids.filter(F.col("exchange").isin(*exchanges))
        .select("exchange", cookie_to_uid("cookie").alias("uid"), "src_hour")
        .filter(F.col("uid").isNotNull())
        .join(panel.select("uid").distinct(), "uid", "left_semi")
    )


def _panel_grid(panel: DataFrame, exchanges: Sequence[str]) -> DataFrame:
    return panel.select("segment", "uid").withColumn("exchange", F.explode(F.array(*[F.lit(e) for e in exchanges])))


def panel_request_counts(panel: DataFrame, bids: DataFrame, exchanges: Sequence[str] = PANEL_EXCHANGES) -> DataFrame:
    """Bid requests per (segment, exchange, panel user), zeros included."""
    counts = panel_requests(panel, bids, exchanges).groupBy("exchange", "uid").agg(F.count(F.lit(1)).alias("requests"))
    out = _panel_grid(panel, exchanges).join(counts, ["exchange", "uid"], "left")
    return out.select("segment", "exchange", "uid", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"))


def panel_running_ranks(panel: DataFrame, bids: DataFrame, exchanges: Sequence[str] = PANEL_EXCHANGES) -> DataFrame:
    """For every partition hour from the first to the last in the bid log, each panel user's
    cumulative requests since the start, ranked within (segment, exchange, hour)."""
    hourly = panel_requests(panel, bids, exchanges).groupBy("exchange", "uid", "src_hour").agg(F.count(F.lit(1)).alias("n"))
    fmt = "yyyyMMddHH"
    span = bids.agg(F.min("src_hour").alias("first"), F.max("src_hour").alias("last")).first()
    hours = F.sequence(
        F.to_timestamp(F.lit(span["first"]), fmt), F.to_timestamp(F.lit(span["last"]), fmt), F.expr("INTERVAL 1 HOUR")
    )
    grid = (
        _panel_grid(panel, exchanges)
        .withColumn("hour_ts", F.explode(hours))
        .withColumn("hour", F.date_format("hour_ts", fmt))
        .drop("hour_ts")
    )
    filled = grid.join(
        hourly.withColumnRenamed("src_hour", "hour"), ["exchange", "uid", "hour"], "left"
    ).withColumn("n", F.coalesce("n", F.lit(0)))
    running = Window.partitionBy("segment", "exchange", "uid").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = filled.withColumn("cumulative", F.sum("n").over(running).cast("long"))
    rank = F.row_number().over(Window.partitionBy("segment", "exchange", "hour").orderBy(F.desc("cumulative"), "uid"))
    return ranked.select("segment", "exchange", "hour", "uid", "cumulative", rank.cast("int").alias("rank"))
