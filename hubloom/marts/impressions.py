"""Denormalized impression tables with point-in-time attributes and post-impression activity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubloom.advertising.facts import Facts, delivery_count_aggs
from hubloom.advertising.feeds import BANNERS, CAMPAIGNS, USERS
from hubloom.functions.campaigns import MONEY_TYPE
from hubloom.operators.rows import union_distinct
from hubloom.operators.skew import HotKeys
from hubloom.operators.timeline import aggregate_events_as_of
from hubloom.operators.versions import filter_changed_records
from hubloom.schema import Feed


def _nullify_empty_strings(*columns: str) -> dict[str, Column]:
    return {name: F.nullif(F.col(name), F.lit("")) for name in columns}


def enrich_impressions(facts: Facts) -> DataFrame:
    """Enrich each impression with its point-in-time user, banner and campaign attributes.

    Attributes come from each ID's latest snapshot loaded at or before the impression. Empty
    strings become null because the vault's history does not distinguish between the two.
    """
    attributes_by_feed = {
        USERS: _nullify_empty_strings("segment", "tariff"),
        BANNERS: _nullify_empty_strings("creative_type", "message"),
        CAMPAIGNS: {"daily_budget": F.col("daily_budget").cast(MONEY_TYPE)},
    }
    as_of_condition = F.expr(
        "known_from <= show_ts AND (known_until IS NULL OR show_ts < known_until)"
    )
    enriched_df = facts.impressions.selectExpr(
        "load_id",
        "banner_id",
        "campaign_id",
        "user_id",
        "show_ts",
        "clicked AS is_clicked",
    )
    for feed, attributes in attributes_by_feed.items():
        periods_df = _build_validity_periods(facts.snapshots(feed), feed, attributes)
        enriched_df = facts.enrich(enriched_df, feed, periods_df, as_of_condition).drop(
            "known_from", "known_until"
        )
    return enriched_df.withColumn("event_date", F.to_date("show_ts"))


def _build_validity_periods(
    snapshots_df: DataFrame, feed: Feed, attributes: Mapping[str, Column]
) -> DataFrame:
    """Collapse consecutive unchanged snapshots into validity periods to limit join fan-out."""
    business_key = feed.business_key
    normalized_df = snapshots_df.withColumns(dict(attributes))
    versions_df = filter_changed_records(
        normalized_df, business_key, "load_ts", list(attributes)
    )
    next_load_ts = F.lead("load_ts").over(
        Window.partitionBy(*business_key).orderBy("load_ts")
    )
    return versions_df.select(
        *business_key,
        F.col("load_ts").alias("known_from"),
        next_load_ts.alias("known_until"),
        *attributes,
    )


def build_user_campaign_bridge(
    impressions_df: DataFrame,
    installs_df: DataFrame,
    actions_df: DataFrame,
    hot_users: HotKeys,
) -> DataFrame:
    """Aggregate exposure per user and campaign, with installs and sessions since first exposure.

    ``hot_users`` holds the skewed user IDs in the installs and actions.
    """
    exposure_df = impressions_df.groupBy("user_id", "campaign_id").agg(
        *delivery_count_aggs(),
        F.count_distinct("banner_id").alias("banners"),
        F.min("show_ts").alias("first_show_ts"),
        F.max("show_ts").alias("last_show_ts"),
    )
    events_df = union_distinct(
        [
            installs_df.selectExpr(
                "user_id", "install_timestamp AS event_ts", "1 AS is_install"
            ),
            actions_df.selectExpr(
                "user_id", "session_start AS event_ts", "1 AS is_session"
            ),
        ]
    )
    post_exposure_measures = {
        "later_installs": (F.sum, F.col("is_install")),
        "later_sessions": (F.sum, F.col("is_session")),
    }
    return aggregate_events_as_of(
        exposure_df,
        events_df,
        ["user_id"],
        probe_time="first_show_ts",
        event_time="event_ts",
        measures=post_exposure_measures,
        following=True,
        hot_keys=hot_users,
    ).fillna(0, list(post_exposure_measures))
