"""Raw web-server access lines as typed requests, and the tenant and log table each belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelflow.functions.fields import null_if_dash
from pixelflow.operators.enrich import TRACKED_EVENTS
from pixelflow.sources.logs import ACCESS_LINE, ACCESS_TIME

RAW_LINE = ["log_path", "line_no"]
#: Log tables with a path of their own; the plain event path feeds the first one's table.
EVENT_PATH, EVENT_TABLE = "evt", "ias"
OWN_PATHS = ("adx", "dbm", "jspx", "xchout", "xchin", "ias", "openvv")


def raw_lines(raw: DataFrame, kind: str) -> DataFrame:
    """Distinct raw log lines of one type."""
    return raw.filter(F.col("log_path").contains(f"/type={kind}/")).dropDuplicates(RAW_LINE)


def access_requests(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed requests, lines that don't fit the access-log layout or have no readable time)."""
    field = [F.regexp_extract("line", ACCESS_LINE, i) for i in range(10)]
    at = F.when(F.col("line").rlike(ACCESS_LINE), F.try_to_timestamp(field[3], F.lit(ACCESS_TIME)))
    lines = raw_lines(raw, "access").withColumn("logged_at", at)
    request = F.split(field[4], " ")
    typed = lines.filter(F.col("logged_at").isNotNull()).select(
        *RAW_LINE,
        F.regexp_replace(F.substring_index("log_path", "/", -1), r"\.gz$", "").alias("node"),
        field[1].alias("remote_addr"),
        "logged_at",
        F.when(F.size(request) == 3, request[0]).alias("method"),
        F.when(F.size(request) == 3, request[1]).alias("target"),
        field[5].try_cast("int").alias("status"),
        field[6].try_cast("long").alias("bytes"),
        *[null_if_dash(field[i]).alias(name) for i, name in ((7, "referer"), (8, "user_agent"), (9, "forwarded_for"))],
    )
    return typed, lines.filter(F.col("logged_at").isNull()).select(*RAW_LINE, "line")


def argument(target: str, name: str) -> Column:
    """The first argument of that name as sent; NULL when absent or empty."""
    query = F.regexp_extract(target, r"\?([\s\S]*)", 1)
    return F.nullif(F.regexp_extract(query, rf"(?:^|&){name}(?:=([^&]*))?(?=&|\z)", 1), F.lit(""))


def route_requests(requests: DataFrame) -> DataFrame:
    """`requests` with tenant, log_table, client, collection, segment, pixel_id, a1 and a2.

    The first rule that fits the decoded path decides: a log table's own path, a pixel path in any
    letter case, then the path of a tracked event. A path with broken escapes is taken as sent.
    """
    sent = F.substring_index("target", "?", 1)
    path = F.coalesce(F.try_url_decode(F.replace(sent, F.lit("+"), F.lit("%2B"))), sent)

    def part(pattern: str, group: int = 1) -> Column:
        return F.nullif(F.regexp_extract("_path", pattern, group), F.lit(""))

    own = part(rf"^/man/({'|'.join([*OWN_PATHS, EVENT_PATH])})/\z")
    site = "(?i)/man/site/([^/]+)/([^/]+)/([^/]+)/([^/]+)/"
    jspx, xchout = part("(?i)/man/jspx/([^/]+)/"), part("(?i)/man/xchout/([^/]+)/")
    is_site = own.isNull() & jspx.isNull() & part(site).isNotNull()
    log_table = (
        F.when(own == EVENT_PATH, F.lit(EVENT_TABLE))
        .when(own.isNotNull(), own)
        .when(jspx.isNotNull(), F.lit("jspx"))
        .when(is_site, part(site, 2))
        .when(xchout.isNotNull(), F.lit("xchout"))
        .otherwise(part(f"/man/({'|'.join(TRACKED_EVENTS)})/"))
    )
    pixel = F.when(own.isNull(), F.coalesce(jspx, part(site, 4), xchout))
    routed = requests.withColumn("_path", path).withColumn("log_table", log_table)
    return routed.select(
        *requests.columns,
        F.when(is_site, part(site)).when(F.col("log_table").isNotNull(), F.lit("man")).alias("tenant"),
        "log_table",
        *[F.when(is_site, part(site, i)).alias(name) for i, name in ((1, "client"), (2, "collection"), (3, "segment"))],
        pixel.alias("pixel_id"),
        argument("target", "a1").alias("a1"),
        argument("target", "a2").alias("a2"),
    )


def traffic(routed: DataFrame) -> DataFrame:
    """Requests, errors, bytes and distinct clients per UTC hour, tenant and log table."""
    hour = (F.floor(F.unix_seconds("logged_at") / 3600) * 3600).cast("long")
    return routed.groupBy(hour.alias("hour_start"), "tenant", "log_table").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") >= 400).alias("errors"),
        F.sum("bytes").alias("bytes"),
        F.countDistinct("remote_addr").alias("clients"),
    )


def quoted_optouts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(uid_got, uid_set) of the opt-out lines with 18 quoted fields, and the other lines."""
    lines = raw_lines(raw, "optout").withColumn("whole", F.coalesce(F.col("line").rlike(r'^"[^"]*"(,"[^"]*"){17}\z'), F.lit(False)))
    fields = F.split("line", '","')
    named = lines.filter("whole").select(fields[2].alias("uid_got"), fields[3].alias("uid_set"))
    return named, lines.filter("NOT whole").select(*RAW_LINE, "line")
