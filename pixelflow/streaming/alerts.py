"""Threshold alerts over event-time windows of the sync-response and error-log streams.

Sync errors are counted per feed, code and tumbling UTC hour; invalid user-ID cookie lines
per tumbling UTC day. A window alerts as soon as its count exceeds the limit. Late lines still
count: they correct the window's alert, or raise one, however long ago the window ended. Every
micro-batch appends the alerts that it raised or corrected; the latest row of a window holds.

The watermark closes windows after `KEPT`, which bounds the state: one number per feed, code and
hour of that time, however many lines there are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelflow.functions.fields import strip_label
from pixelflow.operators import monitoring as mo
from pixelflow.streaming.runner import run_available

SYNC = "sync"
INVALID_UID = "invalid_uid"
ALERT_COLUMNS = ("kind", "key", "window_start", "count")
ALERT_SCHEMA = "kind string, key string, window_start long, count long, batch long"
#: How long after its end a window takes late lines.
KEPT = "400 days"


def _allowed(code: Column, allowed: Mapping[int, int]) -> Column:
    """The tolerated count of an error code, NULL for a code without a limit."""
    out = F.lit(None).cast("long")
    for c, n in allowed.items():
        out = F.when(code == F.lit(c), F.lit(n).cast("long")).otherwise(out)
    return out


def sync_error_windows(responses: DataFrame, kept: str = KEPT) -> DataFrame:
    """Responses per (hour window, feed, numeric error code)."""
    code = strip_label("error", "ERROR: ").try_cast("int")
    return (
        responses.select("feed", code.alias("code"), F.timestamp_millis("at_ms").alias("ts"))
        .filter(F.col("code").isNotNull())
        .withWatermark("ts", kept)
        .groupBy(F.window("ts", "1 hour"), "feed", "code")
        .count()
    )


def sync_alert_rows(windows: DataFrame, allowed: Mapping[int, int]) -> DataFrame:
    """Alert rows of sync windows: strictly above the code's limit."""
    limit = _allowed(F.col("code"), allowed)
    return windows.filter(F.coalesce(F.col("count") > limit, F.lit(False))).select(
        F.lit(SYNC).alias("kind"),
        F.concat_ws(":", F.col("feed"), F.col("code").cast("string")).alias("key"),
        F.unix_seconds(F.col("window.start")).alias("window_start"),
        F.col("count").cast("long").alias("count"),
    )


def invalid_uid_windows(errors: DataFrame, kept: str = KEPT) -> DataFrame:
    """Invalid user-ID cookie lines per UTC day, the day taken from the line's own date."""
    day = F.to_timestamp(F.try_to_date(F.substring("line", 1, 10), "yyyy/MM/dd"))
    return (
        errors.filter(F.col("line").contains(mo.INVALID_UID_TEXT))
        .select(day.alias("ts"))
        .filter(F.col("ts").isNotNull())
        .withWatermark("ts", kept)
        .groupBy(F.window("ts", "1 day"))
        .count()
    )


def invalid_uid_alert_rows(windows: DataFrame, limit: int) -> DataFrame:
    return windows.filter(F.col("count") > F.lit(limit)).select(
        F.lit(INVALID_UID).alias("kind"),
        F.lit(None).cast("string").alias("key"),
        F.unix_seconds(F.col("window.start")).alias("window_start"),
        F.col("count").cast("long").alias("count"),
    )


def _append_alerts(alerts: DataFrame, sink: str, checkpoint: str) -> None:
    """Appends each micro-batch's alerts to a folder of its own, which a repeated batch replaces."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    run_available(alerts.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def stream_alerts(
    responses: DataFrame,
    errors: DataFrame,
    sink: str,
    checkpoints: str,
    factor: float = 1.0,
    limit: int = mo.INVALID_UID_LIMIT,
) -> DataFrame:
    """Runs both alert streams into append-only Parquet sinks under `sink`; returns the latest
    alert of every window that has one."""
    spark = responses.sparkSession
    streams = {
        SYNC: sync_alert_rows(sync_error_windows(responses), mo.scaled_limits(factor)),
        INVALID_UID: invalid_uid_alert_rows(invalid_uid_windows(errors), limit),
    }
    for kind, alerts in streams.items():
        _append_alerts(alerts, f"{sink}/{kind}", f"{checkpoints}/{kind}")
    written = [spark.read.schema(ALERT_SCHEMA).option("basePath", f"{sink}/{kind}").parquet(f"{sink}/{kind}") for kind in streams]
    window = ALERT_COLUMNS[:-1]
    return written[0].unionByName(written[1]).groupBy(*window).agg(F.max_by("count", "batch").alias("count"))
