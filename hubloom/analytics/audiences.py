"""Audience analytics: reach, overlap, campaign families and lookalike scoring."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubloom.marts.campaign_days import CAMPAIGN_DAY_KEY, campaign_day_window
from hubloom.operators.graphs import connected_components, random_walk_with_restart
from hubloom.operators.overlaps import compute_intersection_sizes
from hubloom.operators.rows import union_all
from hubloom.operators.skew import HotKeys
from hubloom.runtime import materialize

# A HyperLogLog sketch with 2^14 registers uses at most 16 KB and has about 0.8% relative error.
SKETCH_PRECISION = 14


def compute_audience_overlaps(shows: DataFrame) -> DataFrame:
    """Compute the exact audience overlap for each pair of campaigns with a user in common."""
    intersections = materialize(
        compute_intersection_sizes(shows, "user_id", "campaign_id"), "overlaps"
    )
    audience_sizes = intersections.filter("set_a = set_b")
    return (
        intersections.filter("set_a < set_b")
        .join(audience_sizes.selectExpr("set_a", "shared AS users_a"), "set_a")
        .join(audience_sizes.selectExpr("set_b", "shared AS users_b"), "set_b")
        .selectExpr(
            "set_a AS campaign_a",
            "set_b AS campaign_b",
            "users_a",
            "users_b",
            "shared AS shared_users",
            "shared / (users_a + users_b - shared) AS jaccard",
        )
    )


def find_campaign_families(shows: DataFrame) -> DataFrame:
    """Group campaigns into connected components based on shared banners.

    Linking each of a banner's campaigns to the one with the lowest ID connects them all, using one
    edge per campaign instead of one per pair.
    """
    min_campaign_id = F.min("campaign_id").over(Window.partitionBy("banner_id"))
    edges = materialize(
        shows.select("banner_id", "campaign_id")
        .distinct()
        .select(F.col("campaign_id").alias("a"), min_campaign_id.alias("b"))
        .groupBy("a", "b")
        .count(),
        "ties",
    )
    banner_counts = edges.filter("a = b").selectExpr("a AS node", "count AS banners")
    family_window = Window.partitionBy("component")
    return (
        connected_components(edges)
        .join(banner_counts, "node", "left")
        .select(
            F.col("node").alias("campaign_id"),
            F.min("node").over(family_window).alias("family_id"),
            F.count("*").over(family_window).alias("family_campaigns"),
            F.sum("banners").over(family_window).alias("family_banners"),
        )
    )


def score_lookalikes(
    clicks: DataFrame,
    installs: DataFrame,
    num_steps: int = 20,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Score users by random walk with restart on the click graph, seeded by users who installed."""
    user_banners = materialize(
        clicks.select("user_id", "banner_id").distinct(), "clicked"
    )
    seeds = installs.select("user_id").distinct().withColumn("installed", F.lit(True))
    edges = (
        HotKeys.measure(user_banners, "user_id")
        .join(user_banners, seeds, spread_by="banner_id", how="left")
        .selectExpr(
            "user_id AS left", "banner_id AS right", "installed IS NOT NULL AS is_seed"
        )
    )
    return random_walk_with_restart(edges, num_steps, restart_prob).selectExpr(
        "left AS user_id", "is_seed", "degree AS banners", "probability AS score"
    )


def build_reach_sketches(shows: DataFrame) -> DataFrame:
    """Build a mergeable, bounded-size HyperLogLog ``sketch`` of users per campaign and day."""
    by_day = shows.groupBy("campaign_id", F.to_date("show_ts").alias("event_date"))
    return by_day.agg(F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"))


def _add_overall_sketches(sketches: DataFrame) -> DataFrame:
    overall = sketches.groupBy("event_date").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return union_all([sketches, overall])


def estimate_reach_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate ``reach`` over an inclusive date range, per campaign and overall (null ID)."""
    range_sketches = _add_overall_sketches(
        sketches.filter(F.col("event_date").between(start_date, end_date))
    )
    reach = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return range_sketches.groupBy("campaign_id").agg(reach.alias("reach"))


def estimate_rolling_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily, seven-day and cumulative reach, per campaign and overall (null ID)."""
    merged = F.hll_union_agg("sketch")
    return _add_overall_sketches(sketches).select(
        *CAMPAIGN_DAY_KEY,
        F.hll_sketch_estimate("sketch").alias("reach_1d"),
        F.hll_sketch_estimate(merged.over(campaign_day_window(-6, 0))).alias(
            "reach_7d"
        ),
        F.hll_sketch_estimate(
            merged.over(campaign_day_window(Window.unboundedPreceding, 0))
        ).alias("reach_to_date"),
    )
