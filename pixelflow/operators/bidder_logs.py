"""Experiment records from the bidders' raw log lines: assignments and wins, arms and spend."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelflow.functions.fields import MISSING
from pixelflow.operators import experiments as ex
from pixelflow.operators.web_requests import RAW_LINE

ASSIGNMENT, WIN = "abtestassignment", "win"
#: Positions of the fields that each type of line must have.
POSITIONS = {
    ASSIGNMENT: {"at_ms": 1, "uid": 4, "level": 5, "entity_id": 6, "arm": 7},
    WIN: {"entity_id": 5, "price": 8, "uid": 32},
}


def lines_between(raw: DataFrame, first_day: date | None, last_day: date | None) -> DataFrame:
    """Distinct assignment and win lines of the files of a day range, both days included.

    Paths start with their day, so the range is one on the path, which the scan can skip by.
    """
    path = F.col("log_path")
    if first_day is not None:
        raw = raw.filter(path >= f"{first_day:year=%Y/month=%m/day=%d}")
    if last_day is not None:
        raw = raw.filter(path < f"{last_day + timedelta(days=1):year=%Y/month=%m/day=%d}")
    return raw.filter(path.contains(f"/type={ASSIGNMENT}/") | path.contains(f"/type={WIN}/")).dropDuplicates(RAW_LINE)


def bidder_records(lines: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Both types of lines typed in one pass: (log_path, line_no, won, at_ms, uid, level, entity_id,
    arm, price, reason). `reason` tells why a line is no record; NULL for good ones.

    A win is one of its strategy. Strategies must be in the hierarchy.
    """
    parts, won = F.split("line", "\t", -1), F.col("log_path").contains(f"/type={WIN}/")

    def field(name: str) -> Column:
        places = [F.get(parts, POSITIONS[kind][name]) if name in POSITIONS[kind] else F.lit(None) for kind in (WIN, ASSIGNMENT)]
        text = F.when(won, places[0]).otherwise(places[1])
        return F.when(~text.isin("", MISSING), text)

    named = lines.select(*RAW_LINE, won.alias("won"), *[field(name).alias(name) for name in ("at_ms", "uid", "level", "entity_id", "arm", "price")])
    named = named.withColumn("level", F.when(F.col("won"), F.lit(ex.STRATEGY)).otherwise(F.col("level")))
    typed = {"at_number": F.col("at_ms").try_cast("long"), "price_number": F.col("price").try_cast("decimal(38,6)")}
    strategies = hierarchy.select(F.col("strategy_id").alias("known_strategy")).distinct()
    known = named.withColumns(typed).join(strategies, F.col("entity_id") == F.col("known_strategy"), "left")

    def absent(*names: str) -> Column:
        return F.array_contains(F.array(*[F.col(name).isNull() for name in names]), True)

    reason = (
        F.when(F.col("won") & absent(*POSITIONS[WIN]) | ~F.col("won") & absent(*POSITIONS[ASSIGNMENT]), F.lit("missing_field"))
        .when(F.col("won") & F.col("price_number").isNull(), F.lit("bad_price"))
        .when(~F.col("won") & F.col("at_number").isNull(), F.lit("bad_time"))
        .when(~F.col("level").isin(ex.CAMPAIGN, ex.STRATEGY), F.lit("bad_level"))
        .when(~F.col("won") & ~F.col("arm").isin(*ex.ARMS), F.lit("bad_arm"))
        .when((F.col("level") == ex.STRATEGY) & F.col("known_strategy").isNull(), F.lit("unknown_strategy"))
    )
    return known.select(
        *RAW_LINE, "won", F.col("at_number").alias("at_ms"), "uid", "level", "entity_id", "arm", F.col("price_number").alias("price"), reason.alias("reason")
    )


def assignments_and_wins(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(assignments as the arms take them, wins with a price). Records of one time are ordered by
    file and line, which take the place of a sequence number."""
    good = records.filter(F.col("reason").isNull())
    assignments = good.filter(~F.col("won")).select(F.struct(*RAW_LINE).alias("seq"), "at_ms", "uid", "level", "entity_id", "arm")
    wins = good.filter(F.col("won") & (F.col("price") != 0)).select(F.col("entity_id").alias("strategy_id"), "uid", "price")
    return assignments, wins


def arm_report(arms: DataFrame, wins: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Users by arm, impressions and spend on test users, for every entity with an arm."""
    names = {"test_users": "T", "control_users": "C", "dirty_users": ex.DIRTY}
    users = arms.groupBy("level", "entity_id").agg(*[F.count_if(F.col("arm") == arm).alias(name) for name, arm in names.items()])
    spent = users.join(ex.treated_spend(wins, arms, hierarchy), ["level", "entity_id"], "left")
    return spent.select(
        "level", "entity_id", *names, F.coalesce("impressions", F.lit(0)).alias("impressions"),
        F.coalesce("spend", F.lit(0)).cast("decimal(38,6)").alias("spend"),
    )
