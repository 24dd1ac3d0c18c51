"""Entry points that build the data marts from a directory of staged feeds.

Persisted marts are written to the ``store`` directory, or to a scratch path if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from hubloom.advertising.facts import Facts
from hubloom.advertising.feeds import ACTIONS, CAMPAIGNS, INSTALLS
from hubloom.marts import campaign_days, dimensions, pacing
from hubloom.marts.impressions import enrich_impressions, build_user_campaign_bridge
from hubloom.marts.restatements import CampaignLedger
from hubloom.plans.vault_loads import discover_loads, build_virtual_vault
from hubloom.runtime import new_scratch_path
from hubloom.sources.tables import replace_partitions, replace_table


def campaign_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions and clicks per campaign and day, including unknown campaigns."""
    return campaign_days.compute_daily_counts(Facts(spark, data_dir).impressions)


def campaign_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impressions, clicks, CPM, CPC and CTR per campaign and day at current budgets."""
    facts = Facts(spark, data_dir)
    return campaign_days.with_cost_metrics(
        campaign_days.compute_daily_counts(facts.impressions), facts.campaigns
    )


def campaign_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per campaign with rolling 7-day totals and cumulative reach."""
    facts = Facts(spark, data_dir)
    return campaign_days.compute_rolling_metrics(facts.impressions, facts.shows)


def geo_spend_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute allocated spend and delivery metrics per campaign and town."""
    facts = Facts(spark, data_dir)
    return campaign_days.allocate_spend_by_town(facts.impressions, facts.campaigns)


def budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's spend, at point-in-time budgets, with its planned spend."""
    facts = Facts(spark, data_dir)
    return pacing.compare_spend_to_plan(facts.shows, facts.snapshots(CAMPAIGNS))


def campaign_metrics_restated(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the daily campaign totals that each load created or restated."""
    ledger = CampaignLedger(spark, store or new_scratch_path(spark, "ledger"))
    ledger.catch_up(Facts(spark, data_dir).shows)
    return ledger.restatements()


def current_users(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build and persist the user dimension, including users that appear only in fact tables."""
    users_df = dimensions.get_current_users(
        build_virtual_vault(spark, data_dir, "hub_user", "sat_user")
    )
    return replace_table(
        users_df, store or new_scratch_path(spark, "marts"), "current_users"
    )


def pit_banner_campaign(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build and persist the point-in-time table for banner-campaign links."""
    table_names = (
        "lnk_banner_campaign",
        "hub_banner",
        "hub_campaign",
        "sat_banner",
        "sat_campaign",
    )
    vault = build_virtual_vault(spark, data_dir, *table_names)
    pit_df = dimensions.build_banner_campaign_pit(
        vault, discover_loads(spark, data_dir, vault.model)
    )
    return replace_table(
        pit_df, store or new_scratch_path(spark, "marts"), "pit_banner_campaign"
    )


def bridge_user_campaign(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build and persist the user-campaign bridge of exposure and later installs and sessions."""
    facts = Facts(spark, data_dir)
    installs_df = facts.cleansed(INSTALLS)
    hot_users = facts.hot_users(INSTALLS, ACTIONS)
    bridge_df = build_user_campaign_bridge(
        facts.impressions, installs_df, facts.actions, hot_users
    )
    return replace_table(
        bridge_df, store or new_scratch_path(spark, "marts"), "bridge_user_campaign"
    )


def show_mart_as_of(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build and persist the denormalized impression table, partitioned by event date."""
    enriched_df = enrich_impressions(Facts(spark, data_dir))
    output_dir = store or new_scratch_path(spark, "marts")
    return replace_partitions(enriched_df, output_dir, "show_mart", "event_date").drop(
        "event_date"
    )
