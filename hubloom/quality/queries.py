"""Data quality reports over a directory of staged feeds and an archived topic."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubloom.advertising.facts import Facts
from hubloom.advertising.feeds import (
    CAMPAIGNS,
    DIMENSION_FEEDS,
    DIMENSIONS_BY_FACT,
    EVENT_TIME_COLUMNS,
    FACT_FEEDS,
    FEEDS,
    SHOWS,
)
from hubloom.advertising.model import (
    EVENT_LINKS,
    HISTORY_SATELLITES,
    build_advertising_model,
)
from hubloom.operators import constraints
from hubloom.operators.rows import union_all
from hubloom.plans.vault_loads import (
    catch_up,
    build_quality_report,
    build_virtual_vault,
)
from hubloom.quality import billing, message_types, profiles, reconciliations
from hubloom.runtime import run_in_parallel, materialize, new_scratch_path
from hubloom.schema import Feed
from hubloom.sources.archives import read_archived_messages
from hubloom.sources.tables import read_table
from hubloom.streaming.messages import parse_feed_rows
from hubloom.vault import Vault, checks


def _report_per_table(
    facts: Facts,
    report_fn: Callable[[DataFrame, Feed], DataFrame],
    feeds: Iterable[Feed] = FEEDS,
) -> DataFrame:
    def build_table_report(feed: Feed) -> DataFrame:
        return report_fn(facts.staged(feed), feed).select(
            F.lit(feed.table).alias("table_name"), "*"
        )

    return union_all(run_in_parallel(facts.spark, build_table_report, feeds))


def _build_loaded_vault(spark: SparkSession, data_dir: str, *tables: str) -> Vault:
    """Incrementally load a scratch vault with the given tables (all by default) for reporting."""
    model = build_advertising_model()
    vault = Vault(
        spark, new_scratch_path(spark, "vault"), model.only(*tables or model.names)
    )
    return catch_up(vault, data_dir)


def qc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return the fully loaded vault's post-load checks, with their overall status."""
    report_df = materialize(
        build_quality_report(_build_loaded_vault(spark, data_dir)), "checks"
    )
    checks.log_report(report_df)
    return report_df


def qc_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table of the fully loaded vault."""
    return checks.check_row_counts(_build_loaded_vault(spark, data_dir))


def qc_current_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the open versions of users, banners and campaigns."""
    satellite_names = (satellite.name for satellite in HISTORY_SATELLITES)
    return checks.check_open_version_counts(
        build_virtual_vault(spark, data_dir, *satellite_names)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per load in the columns the vault requires, including the click flag."""

    def build_report(staged_df: DataFrame, feed: Feed) -> DataFrame:
        required_columns = (
            (*feed.essential, "is_clicked") if feed is SHOWS else feed.essential
        )
        return constraints.check_not_null(staged_df, required_columns, per=["load_ts"])

    return _report_per_table(Facts(spark, data_dir), build_report)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate business keys per load, and those with conflicting rows."""

    def build_report(staged_df: DataFrame, feed: Feed) -> DataFrame:
        key = feed.business_key
        return constraints.check_unique(
            staged_df, key, per=["load_ts"], ignore=["load_id"]
        )

    return _report_per_table(Facts(spark, data_dir), build_report)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user, banner and campaign keys in facts whose dimension row is late or missing."""
    facts = Facts(spark, data_dir)

    def build_report(feed: Feed, dimension: Feed) -> DataFrame:
        relationship = facts.relationship(feed, dimension)
        return constraints.check_foreign_key(relationship, time="load_ts").selectExpr(
            f"'{feed.table}' AS child_table", f"'{relationship.key}' AS key_column", "*"
        )

    return union_all(
        build_report(feed, parent)
        for feed in FACT_FEEDS
        for parent in DIMENSIONS_BY_FACT[feed]
    )


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic's fields against the declared staging types and lengths."""
    return message_types.check_types(read_archived_messages(spark, data_dir), FEEDS)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving facts, showing how far back each load affects past dates."""

    def build_report(staged_df: DataFrame, feed: Feed) -> DataFrame:
        return profiles.count_late_arrivals(
            staged_df, feed, EVENT_TIME_COLUMNS[feed.table]
        )

    return _report_per_table(Facts(spark, data_dir), build_report, FACT_FEEDS)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, max lengths and approximate distinct counts per column and load."""

    def build_report(staged_df: DataFrame, feed: Feed) -> DataFrame:
        return profiles.profile_columns(staged_df, feed.columns, per=["load_ts"])

    return _report_per_table(Facts(spark, data_dir), build_report)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, banners, campaigns and geos with at least 1% of the impression feed's rows."""
    key_columns = ["user_id", "banner_id", "campaign_id", "geo"]
    return profiles.find_heavy_hitters(
        Facts(spark, data_dir).staged(SHOWS), key_columns
    )


def stale_campaign_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each campaign's stored status is stale as of the latest snapshot."""
    as_of_date = (
        Facts(spark, data_dir)
        .staged(CAMPAIGNS)
        .agg(F.to_date(F.max("load_ts")))
        .scalar()
    )
    vault = build_virtual_vault(spark, data_dir, "hub_campaign", "sat_campaign")
    return reconciliations.check_status_staleness(vault, as_of_date)


def shows_outside_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions served before, during and after each flight, or for unknown campaigns."""
    facts = Facts(spark, data_dir)
    return reconciliations.summarize_delivery_by_flight_phase(
        facts.impressions, facts.campaigns
    )


def stream_batch_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile impressions from the topic against staging, per day."""
    stream_df = parse_feed_rows(read_archived_messages(spark, data_dir), SHOWS)
    return reconciliations.reconcile_batch_and_stream(
        Facts(spark, data_dir).shows, stream_df
    )


def billing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the banners and days whose billed and logged counts differ, with the overcharge."""
    charges_df = read_table(spark, data_dir, "ad_charges")
    return billing.find_billing_discrepancies(
        charges_df, Facts(spark, data_dir).impressions
    )


def load_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's fact rows by outcome and reconcile the new events against the vault."""
    vault = _build_loaded_vault(spark, data_dir, *EVENT_LINKS.values())

    def build_report(staged_df: DataFrame, feed: Feed) -> DataFrame:
        return reconciliations.reconcile_load_counts(
            staged_df, feed, vault.table(EVENT_LINKS[feed])
        )

    return _report_per_table(Facts(spark, data_dir), build_report, FACT_FEEDS)


def metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the CPMs stored with impressions against the current CPM of their campaign-day."""
    vault = _build_loaded_vault(spark, data_dir, "hub_campaign", "bsat_show_metrics")
    return reconciliations.compute_cpm_drift(vault)


def attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dimension attribute changes per load, including those that create no new version."""
    return _report_per_table(
        Facts(spark, data_dir), profiles.column_changes, DIMENSION_FEEDS
    )
