"""What campaigns brought about: credited conversions, delivery against tracking, lift of tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelflow.functions.fields import epoch_day, null_if_dash
from pixelflow.functions.ids import hit_uid, sync_uid
from pixelflow.operators.experiments import CAMPAIGN, STRATEGY, decoded_arm_users
from pixelflow.operators.sync import MATCH_LIFETIME_S, match_status


def conversion_uid() -> Column:
    """The user named by the last `ruid` piece of a conversion's cookies."""
    named = F.filter(F.split("cookies", "; "), lambda piece: piece.startswith("ruid="))
    return F.upper(F.nullif(F.substring(F.try_element_at(named, F.lit(-1)), 6, 1 << 30), F.lit("")))


def attribute_conversions(conversions: DataFrame, events: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Each conversion with the user's latest impression or click in its campaign before it.

    Touches and conversions of a user and campaign are put in one order of time, so the work grows
    with their number and not with their pairs. Conversions without a user get keys of their own.
    """
    strategies = hierarchy.select(F.col("strategy_id").alias("cid"), "campaign_id").distinct()
    touches = (
        events.filter(F.col("event").isin("impression", "click") & F.col("at_ms").isNotNull())
        .select(hit_uid().alias("user"), "cid", "event", "at_ms")
        .filter(F.col("user").isNotNull())
        .distinct()
        .join(strategies, "cid")
        .select("user", "campaign_id", "at_ms", F.struct("event", "cid", "at_ms").alias("touch"))
    )
    converted = conversions.dropDuplicates(["conv_id"]).select(
        "conv_id",
        conversion_uid().alias("uid"),
        null_if_dash("campaign_id").alias("campaign_id"),
        F.unix_millis(F.col("time_iso").try_cast("timestamp")).alias("at_ms"),
    )
    converted = converted.withColumn("user", F.coalesce("uid", F.concat(F.lit("-"), F.col("conv_id").cast("string"))))
    both = converted.unionByName(touches, allowMissingColumns=True)
    is_click = F.col("touch.event") == "click"
    order = Window.partitionBy("user", "campaign_id").orderBy("at_ms", F.col("conv_id").isNotNull(), is_click, "touch.cid")
    last = F.last("touch", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return both.withColumn("last", last).filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "campaign_id",
        "uid",
        F.col("last.event").alias("touch"),
        F.col("last.cid").alias("strategy_id"),
        F.col("last.at_ms").alias("touched_at"),
    )


def reconcile_delivery(wins: DataFrame, events: DataFrame) -> DataFrame:
    """Auctions won and their spend beside impressions tracked, per strategy and day."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    price = F.coalesce(F.col("price").cast("decimal(28,6)"), F.lit(0).cast("decimal(28,6)"))
    day = epoch_day("at_ms").alias("day")
    won = wins.dropDuplicates(["auction_id"]).select(
        null_if_dash("strategy_id").alias("strategy_id"), day, one.alias("won"), price.alias("spend"), none.alias("tracked")
    )
    tracked = events.filter(F.col("event") == "impression").dropDuplicates(["src_file", "line_no"]).select(
        null_if_dash("cid").alias("strategy_id"), day, none.alias("won"), F.lit(0).cast("decimal(28,6)").alias("spend"), one.alias("tracked")
    )
    sums = won.unionByName(tracked).groupBy("strategy_id", "day").agg(*[F.sum(c).alias(c) for c in ("won", "spend", "tracked")])
    return sums.withColumn("spend", F.col("spend").cast("decimal(38,6)")).withColumn("gap", F.col("won") - F.col("tracked"))


def conversion_lift(arms: DataFrame, conversions: DataFrame) -> DataFrame:
    """Converters among test and control users of each campaign, with lift and z score."""
    users = decoded_arm_users(arms.filter(F.col("level") == CAMPAIGN)).select(F.col("entity_id").alias("campaign_id"), "arm", "uid")
    buyers = conversions.select(null_if_dash("campaign_id").alias("campaign_id"), conversion_uid().alias("uid")).distinct()
    marked = users.join(buyers.withColumn("bought", F.lit(True)), ["campaign_id", "uid"], "left")
    test, bought = F.col("arm") == "T", F.col("bought").isNotNull()
    counts = marked.groupBy("campaign_id").agg(
        F.count_if(test).alias("test_users"),
        F.count_if(~test).alias("control_users"),
        F.count_if(test & bought).alias("test_converters"),
        F.count_if(~test & bought).alias("control_converters"),
    )
    n_test, n_control, c_test, c_control = (F.col(c) for c in counts.columns[1:])
    both_arms = (n_test > 0) & (n_control > 0)
    p_test, p_control = F.try_divide(c_test, n_test), F.try_divide(c_control, n_control)
    p = F.try_divide(c_test + c_control, n_test + n_control)
    spread = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1.0), n_test) + F.try_divide(F.lit(1.0), n_control)))
    return counts.withColumns(
        {
            "lift": F.when(both_arms & (c_control > 0), F.try_divide(p_test, p_control) - 1),
            "z": F.when(both_arms & (p > 0) & (p < 1), F.try_divide(p_test - p_control, spread)),
        }
    )


def sync_coverage(outbound: DataFrame, inbound: DataFrame, responses: DataFrame) -> DataFrame:
    """Sync requests per UTC day in both directions, and the share of their users with a live match.

    Only the latest match of a user and day can outlive the others, so matches shrink to one row
    per user and day before they are carried forward over the user's days.
    """
    asked = outbound.select("at_ms", "uid_got", "uid_set", F.lit(1).alias("out")).unionByName(
        inbound.select("at_ms", "uid_got", "uid_set", F.lit(0).alias("out"))
    )
    asked = asked.select(epoch_day("at_ms").alias("day"), sync_uid().alias("uid"), "out")
    requests = asked.groupBy("day").agg(
        F.count_if(F.col("out") == 1).alias("requests_out"), F.count_if(F.col("out") == 0).alias("requests_in")
    )
    matches = match_status(responses).filter(F.col("status") == "ok").select(epoch_day("at_ms").alias("day"), "uid", "at_ms")
    days = asked.filter(F.col("uid").isNotNull()).select("day", "uid", F.lit(None).cast("long").alias("at_ms"), F.lit(True).alias("asked"))
    days = days.unionByName(matches.withColumn("asked", F.lit(False))).groupBy("uid", "day")
    days = days.agg(F.max("at_ms").alias("at_ms"), F.max("asked").alias("asked"))
    latest = F.max("at_ms").over(Window.partitionBy("uid").orderBy("day"))
    ends = (F.unix_date("day").cast("long") + 1) * 86_400
    live = F.coalesce(F.floor(F.col("latest") / 1000) + MATCH_LIFETIME_S >= ends, F.lit(False))
    users = days.withColumn("latest", latest).filter("asked").groupBy("day")
    users = users.agg(F.count(F.lit(1)).alias("users"), F.count_if(live).alias("matched"))
    out = requests.join(users, "day", "left").fillna(0, ["users", "matched"])
    return out.withColumn("coverage", F.try_divide("matched", "users"))


def cohort_cells(arms: DataFrame, hierarchy: DataFrame, membership: DataFrame) -> DataFrame:
    """Users in each test or control cell of a strategy and a later strategy or any campaign, by segment.

    Users with the same arms and segment are counted together before their pairs are listed.
    """
    known = hierarchy.select(F.lit(STRATEGY).alias("level"), F.col("strategy_id").alias("entity_id"))
    known = known.unionByName(hierarchy.select(F.lit(CAMPAIGN).alias("level"), F.col("campaign_id").alias("entity_id")))
    users = decoded_arm_users(arms).join(known.distinct(), ["level", "entity_id"], "left_semi")
    held = users.groupBy("uid").agg(F.array_sort(F.collect_set(F.struct("level", "entity_id", "arm"))).alias("held"))
    alike = held.join(membership.select("segment", "uid").distinct(), "uid").groupBy("held", "segment").agg(F.count(F.lit(1)).alias("users"))
    pairs = alike.withColumn("a", F.explode("held")).filter(F.col("a.level") == STRATEGY).withColumn("b", F.explode("held"))
    pairs = pairs.filter((F.col("b.level") == CAMPAIGN) | (F.col("b.entity_id") > F.col("a.entity_id")))
    return pairs.groupBy(
        F.col("a.entity_id").alias("entity_a"),
        F.col("b.level").alias("level_b"),
        F.col("b.entity_id").alias("entity_b"),
        F.col("a.arm").alias("arm_a"),
        F.col("b.arm").alias("arm_b"),
        "segment",
    ).agg(F.sum("users").alias("users"))
