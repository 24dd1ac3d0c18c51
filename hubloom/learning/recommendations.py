"""Top-k recommendation of unseen banners from active campaigns, ranked by click probability.

The click probability is the banner's base rate, multiplied by a lift if the user is in its target
segment. All users therefore share one global ranking, and each segment has one additional ranking.
A user's best banners are at the top of those two lists, so no user-banner cross join is needed.
"""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubloom.operators.rows import union_all, filter_new_keys
from hubloom.operators.skew import lookup_join
from hubloom.operators.timeline import with_row_number
from hubloom.runtime import materialize, get_shuffle_partitions

# Weight of the prior click rate when smoothing, in pseudo-impressions.
PRIOR_IMPRESSIONS = 100

# Candidates compress so well that partitions sized by shuffle bytes would hold far too many rows.
CANDIDATES_PER_TASK = 500_000

_EVERYONE = ""
_PLACES_PER_CHUNK = 1_000


def get_active_banners(shows: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return banners of campaigns active on the latest load date, with one such campaign each."""
    latest_load_date = campaigns.agg(F.to_date(F.max("load_ts"))).scalar()
    active_campaigns = campaigns.filter(
        latest_load_date.between(F.col("start_date"), F.col("end_date"))
    )
    return (
        shows.select("banner_id", "campaign_id")
        .distinct()
        .join(active_campaigns, "campaign_id", "left_semi")
        .groupBy("banner_id")
        .agg(F.min("campaign_id").alias("campaign_id"))
    )


def estimate_click_rates(audiences: DataFrame) -> DataFrame:
    """Estimate each banner's ``base_rate`` and ``target_rate`` from its delivery per user segment.

    A banner's rate is smoothed towards its creative type's rate, which is in turn smoothed towards
    the overall rate. The targeting lift is shared by all banners and is at least 1.
    """
    audiences = materialize(
        audiences.withColumn("aimed", F.expr("targeting = 'on_target'")), "aim"
    )
    baseline_rate, on_target_rate = audiences.agg(
        *(
            F.expr(
                f"(sum(if({condition}, clicks, 0)) + 0.5) / (sum(if({condition}, impressions, 0)) + 10D)"
            )
            for condition in ("NOT aimed", "aimed")
        )
    ).first()
    lift = max(on_target_rate / baseline_rate, 1.0) if baseline_rate else 1.0

    exposure = F.col("impressions") * F.when(F.col("aimed"), lift).otherwise(1.0)
    rate_aggs = [F.sum("clicks").alias("clicks"), F.sum(exposure).alias("exposure")]
    creative_type = F.expr("coalesce(lower(trim(creative_type)), '') AS kind")
    smoothed_rate = (F.col("clicks") + PRIOR_IMPRESSIONS * F.col("prior")) / (
        F.col("exposure") + PRIOR_IMPRESSIONS
    )
    type_totals = (
        audiences.groupBy(creative_type)
        .agg(*rate_aggs)
        .withColumn("prior", F.lit(baseline_rate or 0.0))
    )
    return (
        audiences.groupBy("banner_id", "target_audience_segment", creative_type)
        .agg(*rate_aggs)
        .join(type_totals.select("kind", smoothed_rate.alias("prior")), "kind")
        .select(
            "banner_id",
            "target_audience_segment",
            F.round(smoothed_rate, 9).alias("base_rate"),
            F.round(F.least(smoothed_rate * lift, F.lit(1.0)), 9).alias("target_rate"),
        )
    )


def recommend_banners(
    offers: DataFrame, users: DataFrame, shows: DataFrame, top: int = 5
) -> DataFrame:
    """Return the ``top`` unseen banners for each user in ``users`` or ``shows``.

    The result is identical to ranking a full cross join. For a user who has seen n banners, the
    ``top`` unseen ones are within the first ``top + n`` ranks of a list, so the candidate count
    scales with impressions rather than with users times banners.

    Args:
        offers: :func:`estimate_click_rates` output for eligible banners, with ``campaign_id``.
    """
    ranked_lists = materialize(_build_ranked_lists(offers), "lists")
    seen_banners = materialize(shows.select("user_id", "banner_id").distinct(), "seen")
    users = materialize(users.select("user_id", "segment"), "users")
    num_entries = ranked_lists.count()
    num_partitions = _estimate_candidate_partitions(users, seen_banners, top)
    candidate_ranks = generate_candidate_ranks(users, seen_banners, top, num_entries)
    candidates = lookup_join(
        candidate_ranks,
        ranked_lists,
        ["place", "audience"],
        lookup_rows=num_entries,
        spread_by="user_id",
    ).repartition(num_partitions, "user_id", "banner_id")
    best_offers = candidates.groupBy("user_id", "banner_id").agg(
        F.min("campaign_id").alias("campaign_id"),
        F.bool_or(F.col("audience") != _EVERYONE).alias("on_target"),
        F.max("rate").alias("click_probability"),
        F.expr(f"min(place) div {_PLACES_PER_CHUNK} AS chunk"),
    )
    # Each task sends only its top rows per user to the final ranking, so co-locate offers first.
    unseen_offers = filter_new_keys(best_offers, seen_banners, ["user_id", "banner_id"])
    unseen_offers = unseen_offers.repartition(num_partitions, "user_id", "chunk")
    rank_window = Window.partitionBy("user_id").orderBy(
        F.desc("click_probability"), "banner_id"
    )
    return (
        unseen_offers.withColumn("banner_rank", F.row_number().over(rank_window))
        .filter(F.col("banner_rank") <= top)
        .select(
            "user_id",
            "banner_rank",
            "banner_id",
            "campaign_id",
            "on_target",
            "click_probability",
        )
    )


def _estimate_candidate_partitions(
    users: DataFrame, seen_banners: DataFrame, top: int
) -> int:
    """Estimate the partitions needed to hold every user's candidates from two ranked lists."""
    num_pairs, num_viewers = seen_banners.agg(
        F.count("*"), F.approx_count_distinct("user_id")
    ).first()
    num_candidates = 2 * (num_pairs + top * (num_viewers + users.count()))
    default_parallelism = users.sparkSession.sparkContext.defaultParallelism
    return max(default_parallelism, ceil(num_candidates / CANDIDATES_PER_TASK))


def generate_candidate_ranks(
    users: DataFrame, seen_banners: DataFrame, top: int, listed: int
) -> DataFrame:
    """Generate the top ranks to look up for each user in the global and segment lists.

    The ranks of very active users are chunked across partitions to avoid skew.
    """
    depth = F.least(F.count("banner_id") + top, F.lit(max(listed, 1)))
    return (
        union_all([users.select("user_id", "segment"), seen_banners])
        .groupBy("user_id")
        .agg(F.max("segment").alias("segment"), depth.alias("depth"))
        .withColumn(
            "start", F.expr(f"explode(sequence(1, depth, {_PLACES_PER_CHUNK}))")
        )
        .repartition(get_shuffle_partitions(users.sparkSession), "user_id", "start")
        .withColumn(
            "audience", F.explode(F.array_union(F.array("segment"), F.lit([_EVERYONE])))
        )
        .selectExpr(
            "user_id",
            "audience",
            f"explode(sequence(start, least(start + {_PLACES_PER_CHUNK - 1}, depth))) AS place",
        )
    )


def _build_ranked_lists(offers: DataFrame) -> DataFrame:
    """Rank banners globally and within each target segment, storing the rank in ``place``."""
    id_columns = ["banner_id", "campaign_id"]
    global_entries = offers.select(
        *id_columns, F.lit(_EVERYONE).alias("audience"), F.expr("base_rate AS rate")
    )
    targeted_offers = offers.filter(F.col("target_audience_segment") != _EVERYONE)
    entries = global_entries.union(
        targeted_offers.select(*id_columns, "target_audience_segment", "target_rate")
    )
    ranked_df = with_row_number(
        entries.withColumn("worse", -F.col("rate")),
        ["audience"],
        ["worse", "banner_id"],
        "place",
        slices=F.floor(F.col("worse") * 100_000),
    )
    return ranked_df.drop("worse")
