"""Raw text logs typed by layout: viewability, legacy per-client hits and quoted CSV logs.

A layout is data: a list of (position, name, type) over the tab-split line, applied with one
`select`. `-` is read as NULL, and numbers use `try_cast`, so a mistyped field becomes NULL
instead of failing the scan. Lines with fewer fields than their layout are set apart with a
reason by `short_lines`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelflow.functions.fields import MISSING, escape_field, unescape_field

# Fields 0-18 shared by every current layout; position 5 is a constant marker.
PREFIX = (
    (0, "uid_got", "string"),
    (1, "uid_set", "string"),
    (2, "uid_reset", "string"),
    (3, "time_iso", "string"),
    (4, "at_ms", "long"),
    (6, "device", "string"),
    (7, "os", "string"),
    (8, "area_code", "string"),
    (9, "city", "string"),
    (10, "country", "string"),
    (11, "latitude", "double"),
    (12, "longitude", "double"),
    (13, "region", "string"),
    (14, "scheme", "string"),
    (15, "referer", "string"),
    (16, "user_agent", "string"),
    (17, "ip", "string"),
    (18, "request_time", "double"),
)
# The same fields without the marker, as the oldest per-client layouts log them.
UNMARKED_PREFIX = tuple((p if p < 5 else p - 1, n, t) for p, n, t in PREFIX)

VIEWABILITY = PREFIX + (
    (20, "iid", "string"),
    (21, "cid", "string"),
    (22, "crid", "string"),
    (23, "top", "double"),
    (24, "left", "double"),
    (26, "iframe", "string"),
    (27, "ad_w", "double"),
    (28, "ad_h", "double"),
    (29, "view_w", "double"),
    (30, "view_h", "double"),
    (31, "event", "string"),
    (32, "viewable", "string"),
    (33, "active", "string"),
    (34, "is_flash", "string"),
    (35, "is_js", "string"),
    (36, "page_url", "string"),
    (37, "reported_device", "string"),
    (38, "reported_os", "string"),
)
VIEWABILITY_FIELDS = 39

# The five shapes of the legacy per-client hit logs, by field count.
LEGACY_SHAPES = {
    "A": (24, PREFIX + ((19, "host", "string"), (20, "client", "string"), (21, "collection", "string"), (22, "misc", "string"))),
    "B": (
        25,
        PREFIX
        + (
            (19, "host", "string"),
            (20, "client", "string"),
            (21, "collection", "string"),
            (22, "misc", "string"),
            (24, "cookies", "string"),
        ),
    ),
    "C": (26, PREFIX + ((19, "host", "string"), (20, "misc", "string"), (22, "client", "string"), (23, "collection", "string"))),
    "D": (21, UNMARKED_PREFIX + ((18, "client", "string"), (19, "collection", "string"), (20, "a1", "string"))),
    "E": (
        28,
        UNMARKED_PREFIX
        + (
            (18, "client", "string"),
            (19, "collection", "string"),
            (20, "a1", "string"),
            (21, "age", "string"),
            (22, "gender", "string"),
            (23, "zip", "string"),
            (24, "em", "string"),
            (25, "event", "string"),
            (26, "offer_ids", "string"),
            (27, "url", "string"),
        ),
    ),
}

# Columns of the quoted CSV opt-out log, in logged order.
OPTOUT_COLUMNS = (
    "ip", "time_local", "uid_got", "uid_set", "browser", "os", "device", "id_cookie", "country", "city",
    "region", "postal_code", "market_code", "area_code", "latitude", "longitude", "referer", "user_agent",
)


def _text(*pairs) -> tuple:
    return tuple((p, n, "string") for p, n in pairs)


# The 47-field site-hit log.
SITE_HIT = PREFIX + _text(
    (19, "host"), (20, "misc"), (22, "client"), (23, "collection"), (24, "segment"), (25, "pixel_id"),
    (26, "path"), (27, "cookies"), (29, "pixel_cookie"), (33, "browser"),
    (34, "a1"), (35, "a2"), (36, "a3"), (37, "a4"), (38, "a5"), (39, "a6"), (40, "a7"), (41, "a8"), (42, "a9"),
    (44, "comment"),
)
SITE_HIT_FIELDS = 47
# Constant texts that the site-hit log writes between its fields, by position.
SITE_HIT_MARKERS = {5: "X1", 21: "M1", 28: "M2", 30: "M3", 31: "X2", 32: "M4", 43: "M5", 45: "M6", 46: "M7"}

# The 34-field impression, click and video event log.
AD_EVENT = PREFIX + _text(
    (20, "event"), (21, "iid"), (22, "cid"), (23, "crid"), (24, "r"), (25, "bid"), (26, "brid"), (27, "comment"),
    (28, "exchange"), (29, "ssp"), (30, "cookies"), (32, "redirect"),
)
AD_EVENT_FIELDS = 34

# Outbound (34 fields) and inbound (27 fields) ID-sync logs; inbound cookies are bracketed.
OUTBOUND_SYNC = PREFIX + _text(
    (20, "partner"), (21, "npc"), (22, "offer_ids"), (23, "redirect"), (28, "debug_step"), (29, "debug"),
    (31, "segment"), (32, "cookies"), (33, "comment"),
)
OUTBOUND_SYNC_FIELDS = 34
INBOUND_SYNC = PREFIX + _text(
    (20, "partner"), (21, "redirect"), (22, "cookies"), (23, "comment"), (24, "comment2"), (25, "host"), (26, "push"),
)
INBOUND_SYNC_FIELDS = 27

# Partner match responses: 14 fields, 15 with the status of the second feed; labels kept.
MATCH_RESPONSE = (
    (0, "time_iso", "string"), (1, "at_ms", "long"), (2, "request_time", "double"),
) + _text(
    (3, "origin"), (4, "gid"), (5, "cver"), (6, "push"), (7, "error"), (8, "ula"), (9, "cm"), (10, "hm"),
    (11, "uid_got"), (12, "uid_set"), (13, "cookies"),
)
MATCH_RESPONSE_FIELDS = 14

# Field positions the bidder-side readers use, by log kind.
BIDDER = {
    "assignment": (8, ((1, "at_ms", "long"), (4, "uid", "string"), (5, "level", "string"), (6, "entity_id", "string"), (7, "arm", "string"))),
    "win": (33, ((5, "strategy_id", "string"), (8, "price", "decimal(18,6)"), (32, "uid", "string"))),
    "win_extract": (3, ((0, "strategy_id", "string"), (1, "price", "decimal(18,6)"), (2, "uid", "string"))),
    "bid_request": (7, ((3, "exchange", "string"), (6, "cookie", "string"))),
    "conversion": (24, ((3, "time_iso", "string"), (21, "campaign_id", "string"), (23, "cookies", "string"))),
}

# The web server's access log: address, user, [time], "request", status, bytes, "referer",
# "user agent", "forwarded for".
ACCESS_LINE = r'^(\S+) - (\S+) \[([^\]]*)\] "([^"]*)" (\d{3}) (\d+) "([^"]*)" "([^"]*)" "([^"]*)"$'
ACCESS_TIME = "dd/MMM/yyyy:HH:mm:ss Z"


def fields(lines: DataFrame, column: str = "value") -> Column:
    """The tab-separated fields of a line, empty trailing fields kept."""
    return F.split(F.col(column), "\t", -1)


def typed_field(parts: Column, position: int, kind: str, missing_as_null: bool = True) -> Column:
    """One field by position: numbers via `try_cast` (`-` and bad text become NULL); text as
    logged, or with `-` as NULL."""
    raw = F.get(parts, position)
    value = F.when(raw != F.lit(MISSING), raw)
    if kind == "string":
        return value if missing_as_null else raw
    return value.try_cast(kind)


def apply_layout(
    lines: DataFrame, layout: Sequence[tuple[int, str, str]], keep: Sequence[str] = (), missing_as_null: bool = True
) -> DataFrame:
    """One typed column per layout entry, plus the `keep` columns of the line rows."""
    parts = fields(lines)
    return lines.select(*keep, *[typed_field(parts, p, t, missing_as_null).alias(n) for p, n, t in layout])


def log_line(columns: Sequence[str], layout: Sequence[tuple[int, str, str]], count: int, markers: dict[int, str]) -> Column:
    """A row as a line of `count` fields: the columns of the layout escaped, `-` for the others and
    for NULL. `typed_log_lines` reads it back."""
    place = {position: name for position, name, _ in layout if name in columns}
    written = [
        F.coalesce(escape_field(F.col(place[i]).cast("string")), F.lit(MISSING)) if i in place else F.lit(markers.get(i, MISSING))
        for i in range(count)
    ]
    return F.concat_ws("\t", *written)


def typed_log_lines(
    lines: DataFrame, layout: Sequence[tuple[int, str, str]], count: int, keep: Sequence[str], needed: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """(typed rows, unreadable lines with `keep`, `value` and a reason) of lines with escaped fields.

    A line is unreadable if it hasn't `count` fields, or if one of the columns `needed` has no
    value of its type. `-` is kept as logged in text columns.
    """
    parts = fields(lines)
    typed = {name: typed_field(parts, position, kind, missing_as_null=False) for position, name, kind in layout}
    typed |= {name: unescape_field(typed[name]) for _, name, kind in layout if kind == "string"}
    reason = F.when(F.size(parts) != F.lit(count), F.lit("field_count"))
    for name in needed:
        reason = reason.when(typed[name].isNull(), F.lit(f"bad_{name}"))
    flagged = lines.withColumn("reason", reason)
    rows = flagged.filter(F.col("reason").isNull()).select(*keep, *[column.alias(name) for name, column in typed.items()])
    return rows, flagged.filter(F.col("reason").isNotNull()).select(*keep, "value", "reason")


def short_lines(lines: DataFrame, expected: int, keep: Sequence[str] = ()) -> DataFrame:
    """Lines with fewer fields than their layout, with the count found."""
    n = F.size(fields(lines))
    return lines.filter(n < F.lit(expected)).select(*keep, "value", n.alias("fields"))


def read_viewability(lines: DataFrame) -> DataFrame:
    """The geometry and viewability log typed. Right and bottom share one field, joined by a
    backslash; they are split into two numbers."""
    parts = fields(lines)
    corner = F.split(F.coalesce(F.get(parts, 25), F.lit("")), r"\\", 2)
    return lines.filter(F.size(parts) >= F.lit(VIEWABILITY_FIELDS)).select(
        *[typed_field(parts, p, t).alias(n) for p, n, t in VIEWABILITY],
        F.get(corner, 0).try_cast("double").alias("right"),
        F.get(corner, 1).try_cast("double").alias("bottom"),
    )


def read_legacy_hits(lines: DataFrame, shapes: dict | None = None) -> DataFrame:
    """Aligns legacy hit lines, (shape, value) rows, to the site-hit columns.

    Each shape is typed by its own layout; the results are unioned by name, so a column a
    shape does not log is NULL. Lines shorter than their shape are left out (see
    `short_lines`).
    """
    shapes = shapes or LEGACY_SHAPES
    out = None
    for shape, (count, layout) in shapes.items():
        rows = lines.filter((F.col("shape") == F.lit(shape)) & (F.size(fields(lines)) >= F.lit(count)))
        typed = apply_layout(rows, layout, keep=("shape",))
        out = typed if out is None else out.unionByName(typed, allowMissingColumns=True)
    return out


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files (gzip read transparently) with the file each came from."""
    return spark.read.text(path).select("value", F.col("_metadata.file_path").alias("src_path"))


def read_quoted_logs(spark: SparkSession, path: str, columns: Sequence[str] = OPTOUT_COLUMNS) -> DataFrame:
    """A quoted, comma-separated log with a fixed column list; every field is text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).option("quote", '"').option("escape", '"').csv(path)


def _typed_lines(lines: DataFrame, layout, count: int, keep: Sequence[str] = ()) -> DataFrame:
    """Lines with at least `count` fields, typed as the tables hold them: text as logged."""
    return apply_layout(lines.filter(F.size(fields(lines)) >= F.lit(count)), layout, keep, missing_as_null=False)


def read_site_hits(lines: DataFrame) -> DataFrame:
    """The 47-field site-hit log as typed columns; short lines are left to `short_lines`."""
    return _typed_lines(lines, SITE_HIT, SITE_HIT_FIELDS)


def read_ad_events(lines: DataFrame) -> DataFrame:
    """The 34-field ad-event log as typed columns."""
    return _typed_lines(lines, AD_EVENT, AD_EVENT_FIELDS)


def read_sync_requests(outbound: DataFrame, inbound: DataFrame) -> DataFrame:
    """Outbound and inbound sync logs as one table with a `direction` column; the inbound
    cookie header loses its square brackets."""
    out = _typed_lines(outbound, OUTBOUND_SYNC, OUTBOUND_SYNC_FIELDS).withColumn("direction", F.lit("out"))
    inb = _typed_lines(inbound, INBOUND_SYNC, INBOUND_SYNC_FIELDS).withColumn("direction", F.lit("in"))
    inb = inb.withColumn("cookies", F.regexp_replace("cookies", r"^\[|\]$", ""))
    return out.unionByName(inb, allowMissingColumns=True)


def read_match_responses(lines: DataFrame, feed: str) -> DataFrame:
    """Match-response lines of one feed, fields as logged (labels such as `GID: ` kept for the
    typing step); the 15th field, when present, is the status."""
    parts = fields(lines)
    return lines.filter(F.size(parts) >= F.lit(MATCH_RESPONSE_FIELDS)).select(
        F.lit(feed).alias("feed"),
        *[typed_field(parts, p, t, missing_as_null=False).alias(n) for p, n, t in MATCH_RESPONSE],
        F.get(parts, 14).alias("status"),
    )


def read_bidder_logs(lines: DataFrame, kind: str) -> DataFrame:
    """The fields the reports use from one bidder log kind: assignment, win, win_extract,
    bid_request or conversion."""
    count, layout = BIDDER[kind]
    return _typed_lines(lines, layout, count)


def read_access_log(lines: DataFrame) -> DataFrame:
    """Access-log lines as (ip, user, logged_at, request, status, bytes, referer, user_agent,
    forwarded_for); lines that do not match the layout are left out."""
    groups = ["ip", "user", "time_local", "request", "status", "bytes", "referer", "user_agent", "forwarded_for"]
    cols = {g: F.regexp_extract("value", ACCESS_LINE, i + 1) for i, g in enumerate(groups)}
    return lines.filter(F.col("value").rlike(ACCESS_LINE)).select(
        cols["ip"].alias("ip"),
        cols["user"].alias("user"),
        F.try_to_timestamp(cols["time_local"], F.lit(ACCESS_TIME)).alias("logged_at"),
        cols["request"].alias("request"),
        cols["status"].try_cast("int").alias("status"),
        cols["bytes"].try_cast("long").alias("bytes"),
        cols["referer"].alias("referer"),
        cols["user_agent"].alias("user_agent"),
        cols["forwarded_for"].alias("forwarded_for"),
    )


def write_log_files(lines: DataFrame, root: str) -> None:
    """Writes lines (value, day, hour, type) as gzip text files under
    `root/year=/month=/day=/hour=/type=`, the folders that `scan_logs` reads."""
    parts = {"year": F.date_format("day", "yyyy"), "month": F.date_format("day", "MM"), "day": F.date_format("day", "dd")}
    placed = lines.withColumns(parts | {"hour": F.lpad(F.col("hour").cast("string"), 2, "0")})
    folders = ["year", "month", "day", "hour", "type"]
    placed = placed.select(*folders, "value").hint("rebalance", *folders)
    placed.write.partitionBy(*folders).option("compression", "gzip").text(root)


def scan_logs(spark: SparkSession, root: str, start, end, types: Sequence[str]) -> DataFrame:
    """Lines of the log lake `root/year=/month=/day=/hour=/type=` for an inclusive day range
    and the given types, with the partition values and the file of each. Either end of the range may be None.

    The filter is on partition columns only, so Spark prunes the folders of other days and
    types before reading. gzip files are not splittable: each file is read by one task, which
    the 128 MB rotation size keeps small.
    """
    lines = spark.read.option("basePath", root.rstrip("/")).text(root.rstrip("/"))
    day = F.make_date("year", "month", "day")
    chosen = F.col("type").isin(*types)
    if start is not None:
        chosen = chosen & (day >= F.lit(start))
    if end is not None:
        chosen = chosen & (day <= F.lit(end))
    return lines.filter(chosen).select(
        "value", "type", day.alias("day"), F.col("hour").cast("int").alias("hour"), F.col("_metadata.file_path").alias("src_path")
    )


def read_audience_files(spark: SparkSession, path: str, kind: str = "feed") -> DataFrame:
    """Partner audience files: `feed` lines are `cookie TAB seg,seg` as (cookie, segments);
    `list` files hold one cookie per line as (cookie). Blank lines are skipped."""
    lines = spark.read.text(path).filter(F.trim(F.col("value")) != F.lit(""))
    if kind == "list":
        return lines.select(F.trim(F.col("value")).alias("cookie"))
    parts = F.split(F.col("value"), "\t", 2)
    return lines.select(F.get(parts, 0).alias("cookie"), F.coalesce(F.get(parts, 1), F.lit("")).alias("segments"))
