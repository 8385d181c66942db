"""Test/control experiments: arms from assignment logs, overlaps, cohorts, contamination, spend.

Assignment records are (seq, at_ms, uid, level, entity_id, arm): level `C` for a campaign and
`TS` for a strategy, arm `T` (test), `C` (control) or `N` (neither). Records are ordered by
(at_ms, seq). A user seen in conflicting arms becomes `dirty` for good.

The serial fold over each user's records has a closed form, so arms come out of ordinary
partial aggregations (map-side combine) instead of a per-key sort:

* campaign: the conflict is the earliest record whose arm differs from the first record's
  arm, which is the earliest first-occurrence among the other two arms;
* strategy: the anchor is the first T or C record; the own conflict is the first later record
  with another arm; records after the parent campaign's conflict are inherited.

Every report below reads the arms table, one row per (level, entity_id, uid, arm).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelflow.functions.fields import MISSING
from pixelflow.functions.ids import cookie_is_fragile, cookie_to_uid
from pixelflow.operators.grid import every_cell, fill_counts

ARMS = ("T", "C", "N")
REPORTED_ARMS = ("T", "C")
DIRTY = "dirty"
CAMPAIGN = "C"
STRATEGY = "TS"
ARM_KEY = ["level", "entity_id", "uid", "arm"]


# --------------------------------------------------------------------------- records


def split_assignments(assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined). Kept records have a uid and an arm of T, C or N.

    Quarantined rows carry a `reason`: `bad_arm` for any other arm, `no_uid` for a missing uid.
    """
    arm_ok = F.coalesce(F.col("arm").isin(*ARMS), F.lit(False))
    uid_ok = F.coalesce(F.col("uid") != F.lit(MISSING), F.lit(False))
    kept = assignments.filter(arm_ok & uid_ok)
    reason = F.when(~arm_ok, F.lit("bad_arm")).otherwise(F.lit("no_uid"))
    quarantined = assignments.filter(~(arm_ok & uid_ok)).withColumn("reason", reason)
    return kept, quarantined


def _order() -> Column:
    return F.struct(F.col("at_ms"), F.col("seq"))


def _first_of(arm: str) -> Column:
    return F.min(F.when(F.col("arm") == F.lit(arm), _order()))


def _campaign_state(kept: DataFrame) -> DataFrame:
    """Per (entity_id, uid) of campaign records: arm, at_ms and the conflict order (or NULL)."""
    g = (
        kept.filter(F.col("level") == F.lit(CAMPAIGN))
        .groupBy("entity_id", "uid")
        .agg(
            _first_of("T").alias("fT"),
            _first_of("C").alias("fC"),
            _first_of("N").alias("fN"),
            F.max(_order()).alias("last"),
        )
    )
    first = F.least("fT", "fC", "fN")
    a0 = F.when(F.col("fT") == first, F.lit("T")).when(F.col("fC") == first, F.lit("C")).otherwise(F.lit("N"))
    conflict = (
        F.when(a0 == F.lit("T"), F.least("fC", "fN"))
        .when(a0 == F.lit("C"), F.least("fT", "fN"))
        .otherwise(F.least("fT", "fC"))
    )
    return g.select(
        "entity_id",
        "uid",
        F.when(conflict.isNotNull(), F.lit(DIRTY)).otherwise(a0).alias("arm"),
        F.coalesce(conflict.getField("at_ms"), F.col("last").getField("at_ms")).alias("at_ms"),
        conflict.alias("conflict"),
    )


def campaign_arms(kept: DataFrame) -> DataFrame:
    """Arm per (campaign, uid): the first arm, or `dirty` from the first record that differs."""
    return _campaign_state(kept).drop("conflict")


def strategy_arms(kept: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Arms per (strategy, uid); the key includes `arm` because an extra `N` row can exist.

    Dirty when the user leaves the anchor arm, or has any record after the parent campaign's
    conflict (stamped at the last such record). N records before both the anchor and the
    parent conflict leave an `N` row stamped at the last of them.
    """
    recs = kept.filter(F.col("level") == F.lit(STRATEGY))
    g = recs.groupBy("entity_id", "uid").agg(
        _first_of("T").alias("fT"),
        _first_of("C").alias("fC"),
        F.max(_order()).alias("last"),
    )
    parents = (
        _campaign_state(kept)
        .filter(F.col("conflict").isNotNull())
        .select(F.col("entity_id").alias("campaign_id"), "uid", F.col("conflict").alias("P"))
    )
    strategy_to_campaign = hierarchy.select(F.col("strategy_id").alias("entity_id"), "campaign_id").distinct()
    summary = (
        g.join(strategy_to_campaign, "entity_id", "left")
        .join(parents, ["campaign_id", "uid"], "left")
        .withColumn("A", F.least("fT", "fC"))
        .withColumn("armA", F.when(F.col("fT") == F.col("A"), F.lit("T")).when(F.col("fC") == F.col("A"), F.lit("C")))
    )
    o = _order()
    n_stats = (
        recs.filter(F.col("arm") == F.lit("N"))
        .join(summary.select("entity_id", "uid", "A", "P"), ["entity_id", "uid"])
        .groupBy("entity_id", "uid")
        .agg(
            F.min(F.when(F.col("A").isNotNull() & (o > F.col("A")), o)).alias("n_after"),
            F.max(
                F.when(
                    (F.col("A").isNull() | (o < F.col("A"))) & (F.col("P").isNull() | (o < F.col("P"))),
                    o,
                )
            ).alias("n_before"),
        )
    )
    s = summary.join(n_stats, ["entity_id", "uid"], "left")
    other_first = F.when(F.col("armA") == F.lit("T"), F.col("fC")).otherwise(F.col("fT"))
    own_conflict = F.least(other_first, F.col("n_after"))
    inherited = F.col("P").isNotNull() & (F.col("last") > F.col("P"))
    dirty = inherited | own_conflict.isNotNull()
    main = (
        F.when(dirty, F.struct(F.lit(DIRTY).alias("arm"), F.when(inherited, F.col("last.at_ms")).otherwise(own_conflict.getField("at_ms")).alias("at_ms")))
        .when(F.col("A").isNotNull(), F.struct(F.col("armA").alias("arm"), F.col("last.at_ms").alias("at_ms")))
    )
    n_row = F.when(F.col("n_before").isNotNull(), F.struct(F.lit("N").alias("arm"), F.col("n_before.at_ms").alias("at_ms")))
    rows = F.filter(F.array(main, n_row), lambda r: r.isNotNull())
    return s.select("entity_id", "uid", F.explode(rows).alias("r")).select(
        "entity_id", "uid", F.col("r.arm").alias("arm"), F.col("r.at_ms").alias("at_ms")
    )


def all_arms(kept: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """The arms table: campaign rows (level C) and strategy rows (level TS)."""
    c = campaign_arms(kept).withColumn("level", F.lit(CAMPAIGN))
    s = strategy_arms(kept, hierarchy).withColumn("level", F.lit(STRATEGY))
    return c.unionByName(s).select("level", "entity_id", "uid", "arm", "at_ms")


def stable_id_arms(kept: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Arms computed after dropping records of fragile cookie IDs (text with `+` or `/`)."""
    return all_arms(kept.filter(~cookie_is_fragile("uid")), hierarchy)


def neutralize_fragile_ids(arms: DataFrame, job_ms: int) -> DataFrame:
    """Moves fragile IDs of arm T or C to N, stamped with the job time; dirty rows stay."""
    move = F.col("arm").isin(*REPORTED_ARMS) & cookie_is_fragile("uid")
    return (
        arms.withColumn("at_ms", F.when(move, F.lit(job_ms)).otherwise(F.col("at_ms")))
        .withColumn("arm", F.when(move, F.lit("N")).otherwise(F.col("arm")))
        .groupBy(*ARM_KEY)
        .agg(F.max("at_ms").alias("at_ms"))
    )


# --------------------------------------------------------------------------- sizes and overlaps


def entity_grid(hierarchy: DataFrame) -> DataFrame:
    """(level, entity_id, arm): every campaign and strategy of the hierarchy with arms T and C."""
    c = hierarchy.select(F.lit(CAMPAIGN).alias("level"), F.col("campaign_id").alias("entity_id"))
    s = hierarchy.select(F.lit(STRATEGY).alias("level"), F.col("strategy_id").alias("entity_id"))
    return c.unionByName(s).distinct().withColumn("arm", F.explode(F.array(*[F.lit(a) for a in REPORTED_ARMS])))


def arm_sizes(arms: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """T and C size of every hierarchy campaign and strategy, zeros included."""
    counts = (
        arms.filter(F.col("arm").isin(*REPORTED_ARMS))
        .groupBy("level", "entity_id", "arm")
        .agg(F.countDistinct("uid").alias("users"))
    )
    grid = entity_grid(hierarchy)
    return fill_counts(grid, counts, ["level", "entity_id", "arm"], ["users"])


def decoded_arm_users(arms: DataFrame) -> DataFrame:
    """(level, entity_id, arm, uid) of T and C users with cookie IDs decoded to hex, distinct."""
    return (
        arms.filter(F.col("arm").isin(*REPORTED_ARMS))
        .select("level", "entity_id", "arm", cookie_to_uid("uid").alias("uid"))
        .filter(F.col("uid").isNotNull())
        .distinct()
    )


def _arm_size_counts(users: DataFrame) -> DataFrame:
    return users.groupBy("level", "entity_id", "arm").agg(F.count(F.lit(1)).alias("arm_size"))


def arm_segment_overlap(arms: DataFrame, membership: DataFrame, hierarchy: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Users of each hierarchy arm who are members of each requested segment, zeros included."""
    users = decoded_arm_users(arms)
    members = membership.filter(F.col("segment").isin(*segments)).select("segment", "uid")
    hits = users.join(members, "uid").groupBy("level", "entity_id", "arm", "segment").agg(F.count(F.lit(1)).alias("users"))
    grid = entity_grid(hierarchy).withColumn("segment", F.explode(F.array(*[F.lit(s) for s in segments])))
    out = fill_counts(grid, _arm_size_counts(users), ["level", "entity_id", "arm"], ["arm_size"])
    out = fill_counts(out, hits, ["level", "entity_id", "arm", "segment"], ["users"])
    return out.select("level", "entity_id", "arm", "segment", "arm_size", "users")


def experiment_overlap(arms: DataFrame, membership: DataFrame) -> DataFrame:
    """Every active entity and arm against every segment of membership, zeros included."""
    users = decoded_arm_users(arms)
    sizes = F.array(
        *[F.struct(F.lit(a).alias("arm"), F.count_if(F.col("arm") == F.lit(a)).alias("arm_size")) for a in REPORTED_ARMS]
    )
    entities = users.groupBy("level", "entity_id").agg(sizes.alias("sizes")).select("level", "entity_id", F.inline("sizes"))
    grid = every_cell(membership.select("segment").distinct(), entities)
    hits = (
        users.join(membership.select("segment", "uid"), "uid")
        .groupBy("level", "entity_id", "arm", "segment")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    out = fill_counts(grid, hits, ["level", "entity_id", "arm", "segment"], ["users"])
    return out.select("level", "entity_id", "arm", "segment", "arm_size", "users")


def triple_overlap(
    arms: DataFrame, membership: DataFrame, hierarchy: DataFrame, targeting: str, measured: Sequence[str]
) -> DataFrame:
    """Arm size, arm users in the targeting segment, and those also in each measured segment."""
    users = decoded_arm_users(arms)
    targeted = users.join(membership.filter(F.col("segment") == F.lit(targeting)).select("uid"), "uid", "left_semi")
    t_counts = targeted.groupBy("level", "entity_id", "arm").agg(F.count(F.lit(1)).alias("targeted"))
    both = (
        targeted.join(
            membership.filter(F.col("segment").isin(*measured)).select(F.col("segment").alias("measured"), "uid"), "uid"
        )
        .groupBy("level", "entity_id", "arm", "measured")
        .agg(F.count(F.lit(1)).alias("both"))
    )
    grid = entity_grid(hierarchy).withColumn("measured", F.explode(F.array(*[F.lit(s) for s in measured])))
    out = fill_counts(grid, _arm_size_counts(users), ["level", "entity_id", "arm"], ["arm_size"])
    out = fill_counts(out, t_counts, ["level", "entity_id", "arm"], ["targeted"])
    out = fill_counts(out, both, ["level", "entity_id", "arm", "measured"], ["both"])
    return out.select("level", "entity_id", "arm", "measured", "arm_size", "targeted", "both")


def _cells(arms: DataFrame, level: str, entities: DataFrame, id_col: str) -> DataFrame:
    """T and C rows of one level restricted to the entities of a dimension, as (uid, cell)."""
    return (
        arms.filter((F.col("level") == F.lit(level)) & F.col("arm").isin(*REPORTED_ARMS))
        .join(entities.select(F.col(id_col).alias("entity_id")).distinct(), "entity_id", "left_semi")
        .select("uid", F.struct(F.col("entity_id").try_cast("long").alias("k"), F.col("entity_id").alias("id"), "arm").alias("cell"))
    )


def strategy_pair_overlap(arms: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """The four T/C cells of every strategy pair a < b (numerically), zeros included.

    Each user's cells are collected (at most one per strategy, so bounded by the hierarchy),
    users with equal cell sets are counted together, and only then are the pairs of each
    distinct cell set expanded, weighted by its user count.
    """
    cells = _cells(arms, STRATEGY, hierarchy, "strategy_id")
    patterns = cells.groupBy("uid").agg(F.array_sort(F.collect_list("cell")).alias("cells")).groupBy("cells").count()
    pairs = F.flatten(
        F.transform(
            "cells",
            lambda x, i: F.transform(
                F.slice(F.col("cells"), i + 2, F.greatest(F.size("cells"), F.lit(1))),
                lambda y: F.struct(x.alias("a"), y.alias("b")),
            ),
        )
    )
    counts = (
        patterns.select(F.explode(pairs).alias("p"), "count")
        .select(
            F.col("p.a.id").alias("strategy_a"),
            F.col("p.b.id").alias("strategy_b"),
            F.col("p.a.arm").alias("arm_a"),
            F.col("p.b.arm").alias("arm_b"),
            "count",
        )
        .groupBy("strategy_a", "strategy_b", "arm_a", "arm_b")
        .agg(F.sum("count").alias("users"))
    )
    first = _entities(hierarchy, "strategy_id", "strategy_a", "arm_a")
    second = _entities(hierarchy, "strategy_id", "strategy_b", "arm_b")
    ordered = F.col("strategy_a").try_cast("long") < F.col("strategy_b").try_cast("long")
    return fill_counts(every_cell(first, second).filter(ordered), counts, ["strategy_a", "strategy_b", "arm_a", "arm_b"], ["users"])


def _entities(hierarchy: DataFrame, column: str, entity: str, arm: str) -> DataFrame:
    """(entity, arm): each campaign or strategy of the hierarchy in both reported arms."""
    ids = hierarchy.select(F.col(column).alias(entity)).filter(F.col(entity).isNotNull()).distinct()
    return ids.withColumn(arm, F.explode(F.array(*[F.lit(a) for a in REPORTED_ARMS])))


def strategy_campaign_overlap(arms: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """The four T/C cells of every hierarchy strategy against every hierarchy campaign."""
    s_cells = _cells(arms, STRATEGY, hierarchy, "strategy_id")
    c_cells = _cells(arms, CAMPAIGN, hierarchy, "campaign_id")
    per_user = (
        s_cells.groupBy("uid")
        .agg(F.array_sort(F.collect_list("cell")).alias("s"))
        .join(c_cells.groupBy("uid").agg(F.array_sort(F.collect_list("cell")).alias("c")), "uid")
    )
    patterns = per_user.groupBy("s", "c").count()
    pairs = F.flatten(F.transform("s", lambda x: F.transform("c", lambda y: F.struct(x.alias("a"), y.alias("b")))))
    counts = (
        patterns.select(F.explode(pairs).alias("p"), "count")
        .select(
            F.col("p.a.id").alias("strategy_id"),
            F.col("p.b.id").alias("campaign_id"),
            F.col("p.a.arm").alias("arm_s"),
            F.col("p.b.arm").alias("arm_c"),
            "count",
        )
        .groupBy("strategy_id", "campaign_id", "arm_s", "arm_c")
        .agg(F.sum("count").alias("users"))
    )
    strategies = _entities(hierarchy, "strategy_id", "strategy_id", "arm_s")
    campaigns = _entities(hierarchy, "campaign_id", "campaign_id", "arm_c")
    return fill_counts(every_cell(strategies, campaigns), counts, ["strategy_id", "campaign_id", "arm_s", "arm_c"], ["users"])


def exclusive_cohorts(arms: DataFrame, membership: DataFrame, a: str, b: str) -> DataFrame:
    """Eight disjoint cohorts (arm_a, arm_b) of two strategies' T and C users.

    One row per cohort with segment NULL (all users, zeros included), plus one row per
    (cohort, segment) with at least one member. N and dirty count as absent.
    """
    sa = arms.filter(
        (F.col("level") == F.lit(STRATEGY)) & F.col("entity_id").isin(a, b) & F.col("arm").isin(*REPORTED_ARMS)
    )
    users = sa.groupBy("uid").agg(
        F.max(F.when(F.col("entity_id") == F.lit(a), F.col("arm"))).alias("arm_a"),
        F.max(F.when(F.col("entity_id") == F.lit(b), F.col("arm"))).alias("arm_b"),
    )
    overall = users.groupBy("arm_a", "arm_b").agg(F.count(F.lit(1)).alias("users"))
    choices = [F.lit(x) for x in REPORTED_ARMS] + [F.lit(None).cast("string")]
    grid = (
        users.sparkSession.range(1)
        .select(F.explode(F.array(*choices)).alias("arm_a"))
        .withColumn("arm_b", F.explode(F.array(*choices)))
        .filter(F.col("arm_a").isNotNull() | F.col("arm_b").isNotNull())
    )
    totals = (
        grid.join(overall, grid["arm_a"].eqNullSafe(overall["arm_a"]) & grid["arm_b"].eqNullSafe(overall["arm_b"]), "left")
        .select(grid["arm_a"], grid["arm_b"], F.lit(None).cast("string").alias("segment"), F.coalesce(overall["users"], F.lit(0)).cast("long").alias("users"))
    )
    per_segment = (
        users.withColumn("uid", cookie_to_uid("uid"))
        .filter(F.col("uid").isNotNull())
        .join(membership.select("segment", "uid"), "uid")
        .groupBy("arm_a", "arm_b", "segment")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    return totals.unionByName(per_segment)


# --------------------------------------------------------------------------- rollup, contamination, spend


def rollup_campaign_arms(arms: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Campaign arms from strategy arms: T if T in any of its strategies, else C."""
    return (
        arms.filter((F.col("level") == F.lit(STRATEGY)) & F.col("arm").isin(*REPORTED_ARMS))
        .join(hierarchy.select(F.col("strategy_id").alias("entity_id"), "campaign_id"), "entity_id")
        .groupBy("campaign_id", "uid")
        .agg(F.bool_or(F.col("arm") == F.lit("T")).alias("t"))
        .select("campaign_id", "uid", F.when(F.col("t"), F.lit("T")).otherwise(F.lit("C")).alias("arm"))
    )


def decontaminate_arms(rolled: DataFrame, arms: DataFrame, wins: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Drops control users with any win in the campaign and test users with a win from a
    strategy of the campaign where they are not T."""
    mapped = wins.select("strategy_id", "uid").join(hierarchy.select("strategy_id", "campaign_id"), "strategy_id")
    t_at = arms.filter((F.col("level") == F.lit(STRATEGY)) & (F.col("arm") == F.lit("T"))).select(
        F.col("entity_id").alias("strategy_id"), "uid", F.lit(True).alias("is_t")
    )
    flags = (
        mapped.join(t_at, ["strategy_id", "uid"], "left")
        .groupBy("campaign_id", "uid")
        .agg(F.bool_or(F.col("is_t").isNull()).alias("non_t_win"))
    )
    return (
        rolled.join(flags, ["campaign_id", "uid"], "left")
        .filter(
            ~((F.col("arm") == F.lit("C")) & F.col("non_t_win").isNotNull())
            & ~((F.col("arm") == F.lit("T")) & F.coalesce(F.col("non_t_win"), F.lit(False)))
        )
        .select("campaign_id", "uid", "arm")
    )


def unique_wins(wins: DataFrame) -> DataFrame:
    """Wins with repeated auction_id once and NULL prices dropped."""
    return wins.dropDuplicates(["auction_id"]).filter(F.col("price").isNotNull())


def paid_wins(wins: DataFrame, hierarchy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): kept wins have a positive price and a strategy of the hierarchy."""
    w = unique_wins(wins).filter((F.col("price") > 0) & (F.col("strategy_id") != F.lit(MISSING)))
    strategies = hierarchy.select("strategy_id").distinct()
    kept = w.join(strategies, "strategy_id", "left_semi")
    quarantined = (
        wins.join(strategies, "strategy_id", "left_anti").withColumn(
            "reason", F.when(F.col("strategy_id") == F.lit(MISSING), F.lit("no_strategy")).otherwise(F.lit("unmapped_strategy"))
        )
    )
    return kept, quarantined


def _spend(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("price").cast("decimal(38,6)").alias("spend")
    )


def treated_spend(wins: DataFrame, arms: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Impressions and spend on T users per strategy (level TS) and per campaign (level C),
    each level against its own arms. `wins` are already de-duplicated."""
    t_arms = arms.filter(F.col("arm") == F.lit("T"))
    s_t = t_arms.filter(F.col("level") == F.lit(STRATEGY)).select(F.col("entity_id").alias("strategy_id"), "uid")
    c_t = t_arms.filter(F.col("level") == F.lit(CAMPAIGN)).select(F.col("entity_id").alias("campaign_id"), "uid")
    by_strategy = _spend(wins.join(s_t, ["strategy_id", "uid"], "left_semi"), "strategy_id").select(
        F.lit(STRATEGY).alias("level"), F.col("strategy_id").alias("entity_id"), "impressions", "spend"
    )
    by_campaign = _spend(
        wins.join(hierarchy.select("strategy_id", "campaign_id"), "strategy_id").join(
            c_t, ["campaign_id", "uid"], "left_semi"
        ),
        "campaign_id",
    ).select(F.lit(CAMPAIGN).alias("level"), F.col("campaign_id").alias("entity_id"), "impressions", "spend")
    return by_strategy.unionByName(by_campaign)


def clean_treated_spend(wins: DataFrame, clean: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Campaign impressions and spend on test users who survive decontamination."""
    t_users = clean.filter(F.col("arm") == F.lit("T")).select("campaign_id", "uid")
    mapped = unique_wins(wins).join(hierarchy.select("strategy_id", "campaign_id"), "strategy_id")
    return _spend(mapped.join(t_users, ["campaign_id", "uid"], "left_semi"), "campaign_id")


# --------------------------------------------------------------------------- A/A checks


def random_half_split(clean: DataFrame, membership: DataFrame, segment: str, seed: int = 0, bucket_digits: int = 3) -> DataFrame:
    """Splits each (campaign, arm) into its first floor(n/2) users by md5(`<seed>:<uid>`), ties
    by uid, and the rest; both halves are then overlapped with a segment.

    Global ranks come from per-bucket offsets: users are bucketed by the first hex digits of
    their hash, so each window sorts one bucket rather than a whole arm.
    """
    u = clean.select("campaign_id", "arm", "uid").withColumn("h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("uid"))))
    u = u.withColumn("b", F.substring("h", 1, bucket_digits))
    per_bucket = u.groupBy("campaign_id", "arm", "b").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("campaign_id", "arm").orderBy("b")
    offsets = per_bucket.select(
        "campaign_id",
        "arm",
        "b",
        (F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("cnt")).alias("offset"),
        F.sum("cnt").over(Window.partitionBy("campaign_id", "arm")).alias("n"),
    )
    local = F.row_number().over(Window.partitionBy("campaign_id", "arm", "b").orderBy("h", "uid"))
    ranked = u.join(offsets, ["campaign_id", "arm", "b"]).withColumn("rank", F.col("offset") + local)
    halves = ranked.withColumn("half", F.when(F.col("rank") <= F.floor(F.col("n") / 2), F.lit("a")).otherwise(F.lit("b")))
    members = membership.filter(F.col("segment") == F.lit(segment)).select(F.col("uid").alias("hex"), F.lit(1).alias("member"))
    counted = (
        halves.withColumn("hex", cookie_to_uid("uid"))
        .join(members, "hex", "left")
        .groupBy("campaign_id", "arm", "half")
        .agg(F.count(F.lit(1)).alias("half_size"), F.count("member").alias("users"))
    )
    grid = clean.select("campaign_id", "arm").distinct().withColumn("half", F.explode(F.array(F.lit("a"), F.lit("b"))))
    return fill_counts(grid, counted, ["campaign_id", "arm", "half"], ["half_size", "users"])


def id_split(clean: DataFrame, membership: DataFrame, segment: str) -> DataFrame:
    """Splits each clean arm on the first hex digit of the uid: `low` for 0 to 4, else `high`."""
    members = membership.filter(F.col("segment") == F.lit(segment)).select("uid", F.lit(1).alias("member"))
    users = (
        clean.withColumn("uid", cookie_to_uid("uid"))
        .filter(F.col("uid").isNotNull())
        .select("campaign_id", "arm", "uid")
        .distinct()
        .withColumn("group", F.when(F.substring("uid", 1, 1) < F.lit("5"), F.lit("low")).otherwise(F.lit("high")))
    )
    return (
        users.join(members, "uid", "left")
        .groupBy("campaign_id", "arm", "group")
        .agg(F.count(F.lit(1)).alias("group_size"), F.count("member").alias("users"))
    )
