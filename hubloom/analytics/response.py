"""Click-through rate (CTR) analysis by context, creative, frequency and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubloom.advertising.facts import (
    CONTEXT_COLUMNS,
    Facts,
    delivery_count_aggs,
    delivery_sum_aggs,
)
from hubloom.advertising.feeds import USERS
from hubloom.functions.campaigns import classify_targeting
from hubloom.marts.campaign_days import compute_daily_counts, campaign_day_window

_CTR_EXPR = "clicks / impressions AS ctr"


def build_context_cube(impressions: DataFrame) -> DataFrame:
    """Build a cube of impressions, clicks, exact reach and CTR over placement, device type and OS.

    Rows are pre-aggregated per user because the cube expands each row eightfold. ``grouping_level``
    is a bitmask of the rolled-up dimensions: 4 for placement, 2 for device type and 1 for OS.
    """
    return (
        impressions.groupBy("user_id", *CONTEXT_COLUMNS)
        .agg(*delivery_count_aggs())
        .cube(*CONTEXT_COLUMNS)
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            *delivery_sum_aggs(),
            F.count_distinct("user_id").alias("users"),
        )
        .selectExpr(
            "grouping_level",
            *CONTEXT_COLUMNS,
            "impressions",
            "clicks",
            "users",
            _CTR_EXPR,
        )
    )


def rank_top_banners(
    impressions: DataFrame, top_n: int = 10, prior_weight: int = 100
) -> DataFrame:
    """Return the top banners per campaign by CTR, smoothed towards the campaign's CTR.

    Each banner gets ``prior_weight`` pseudo-impressions at the campaign's CTR, so a low-volume
    banner cannot rank first on a single click.
    """
    banner_counts = impressions.groupBy("banner_id", "campaign_id").agg(
        *delivery_count_aggs()
    )
    prior = F.expr("sum(clicks) / sum(impressions) AS prior")
    campaign_priors = banner_counts.groupBy("campaign_id").agg(prior)
    smoothed_ctr = (F.col("clicks") + prior_weight * F.col("prior")) / (
        F.col("impressions") + prior_weight
    )
    # Round so that floating-point error does not break ties between equal estimates.
    sort_keys = [F.round("smoothed_ctr", 9).desc(), F.desc("impressions"), "banner_id"]
    rank = F.row_number().over(Window.partitionBy("campaign_id").orderBy(*sort_keys))
    return (
        banner_counts.join(campaign_priors, "campaign_id")
        .withColumn("smoothed_ctr", smoothed_ctr)
        .withColumn("banner_rank", rank)
        .filter(F.col("banner_rank") <= top_n)
        .select(
            "campaign_id",
            "banner_rank",
            "banner_id",
            "impressions",
            "clicks",
            "smoothed_ctr",
        )
    )


def aggregate_banner_audiences(facts: Facts) -> DataFrame:
    """Aggregate delivery by banner and user segment, adding banner attributes and ``targeting``."""
    segments = facts.users.select("user_id", "segment")
    return (
        facts.enrich(facts.impressions, USERS, segments)
        .groupBy("banner_id", "segment")
        .agg(*delivery_count_aggs())
        .join(facts.banners.drop("load_id", "load_ts"), "banner_id", "left")
        .withColumn(
            "targeting",
            classify_targeting(F.col("target_audience_segment"), F.col("segment")),
        )
    )


def compute_creative_ctr(audiences: DataFrame) -> DataFrame:
    """Compute CTR by creative type, size and targeting from :func:`aggregate_banner_audiences`."""
    creative_cols = [
        F.nullif(name, F.lit("")).alias(name)
        for name in ("creative_type", "banner_size")
    ]
    return (
        audiences.groupBy(*creative_cols, "targeting")
        .agg(*delivery_sum_aggs(), F.count_distinct("banner_id").alias("banners"))
        .selectExpr("*", _CTR_EXPR)
    )


def compute_frequency_curve(
    impressions: DataFrame, max_exposure: int = 10
) -> DataFrame:
    """Compute delivery metrics by the number of times a user has seen a campaign.

    The ``max_exposure`` bucket also covers all later exposures. Only each user's first impressions
    are ranked, which lets Spark apply the limit before the shuffle. The remainder of the campaign's
    totals is then added to the last bucket.
    """
    user_window = Window.partitionBy("user_id", "campaign_id").orderBy(
        "show_ts", "load_id"
    )
    exposure_counts = (
        impressions.withColumn("exposure", F.row_number().over(user_window))
        .filter(F.col("exposure") <= max_exposure)
        .groupBy("campaign_id", "exposure")
        .agg(*delivery_count_aggs())
        .withColumn("users", F.col("impressions"))
    )
    # Count load_id so that both branches read the same columns and Spark can reuse the shuffle.
    total_agg = F.expr(
        "struct(count(load_id) AS impressions, count_if(clicked) AS clicks) AS total"
    )
    campaign_totals = impressions.groupBy("campaign_id").agg(total_agg)
    campaign_window = Window.partitionBy("campaign_id").orderBy("exposure")
    counts_with_remainder = {
        name: F.col(name)
        + F.when(
            F.col("exposure") == max_exposure,
            F.col("total")[name] - F.sum(name).over(campaign_window),
        ).otherwise(0)
        for name in ("impressions", "clicks")
    }
    return (
        exposure_counts.join(campaign_totals, "campaign_id")
        .withColumns(counts_with_remainder)
        .withColumn(
            "users_stopping",
            F.col("users") - F.lead("users", default=0).over(campaign_window),
        )
        .selectExpr(
            "campaign_id",
            "exposure",
            "impressions",
            "clicks",
            _CTR_EXPR,
            "users",
            "users_stopping",
        )
    )


def detect_click_anomalies(
    impressions: DataFrame, min_impressions: int = 5, min_z_score: float = 3.0
) -> DataFrame:
    """Return campaign-days whose clicks are z-score outliers against the trailing seven-day CTR."""
    baseline_window = campaign_day_window(-7, -1)
    expected_ctr = F.col("baseline_ctr")
    impression_count = F.col("impressions")
    baseline = F.sum("clicks").over(baseline_window) / F.sum(impression_count).over(
        baseline_window
    )
    z_score = F.try_divide(
        F.col("clicks") - impression_count * expected_ctr,
        F.sqrt(impression_count * expected_ctr * (1 - expected_ctr)),
    )
    return (
        compute_daily_counts(impressions)
        .withColumn("baseline_ctr", baseline)
        .withColumn("z_score", z_score)
        .filter(
            (impression_count >= min_impressions) & (F.abs("z_score") >= min_z_score)
        )
    )
