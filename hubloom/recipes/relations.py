"""Examples of the filters, joins, set operations and counts used in vault jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubloom.advertising.facts import Facts
from hubloom.advertising.feeds import ACTIONS, BANNERS, FEEDS, INSTALLS, SHOWS, USERS
from hubloom.functions.times import format_timestamp
from hubloom.marts.campaign_days import CAMPAIGN_DAY_KEY, compute_daily_counts
from hubloom.operators import rows
from hubloom.operators.skew import HotKeys, lookup_join
from hubloom.operators.versions import get_latest_versions
from hubloom.plans.vault_loads import build_virtual_vault
from hubloom.runtime import materialize
from hubloom.vault import checks
from hubloom.vault.expressions import diff_hash


def _split_latest_load(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_latest = F.col("load_ts") == table.agg(F.max("load_ts")).scalar()
    return table.filter(is_latest), table.filter(~is_latest)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop staged impressions with a null banner ID or campaign ID."""
    keys_df = (
        Facts(spark, data_dir)
        .staged(SHOWS)
        .select("load_id", "banner_id", "campaign_id")
    )
    return rows.drop_null_rows(keys_df, ["banner_id", "campaign_id"])


def load_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load timestamp, load end timestamp and record source of each banner version."""
    versions = build_virtual_vault(spark, data_dir, "sat_banner").table("sat_banner")
    load_end = format_timestamp(F.col("load_end_dts")).alias("load_end_dts")
    return versions.select("hub_banner_hk", "load_dts", load_end, "record_source")


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current satellite version of each user."""
    return build_virtual_vault(spark, data_dir, "sat_user").current("sat_user")


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each install link to the user hub to look up its user ID."""
    vault = build_virtual_vault(spark, data_dir, "lnk_install", "hub_user")
    links = vault.table("lnk_install").select(
        "lnk_install_hk", "hub_user_hk", "install_timestamp"
    )
    users = vault.table("hub_user").select("hub_user_hk", "user_id")
    return HotKeys.measure(links, "hub_user_hk").join(
        links, users, spread_by="lnk_install_hk"
    )


def join_left_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each banner-campaign link to its campaign's current budget and status."""
    vault = build_virtual_vault(spark, data_dir, "lnk_banner_campaign", "sat_campaign")
    links = vault.table("lnk_banner_campaign").select(
        "lnk_banner_campaign_hk", "hub_campaign_hk"
    )
    campaigns = vault.current("sat_campaign").select(
        "hub_campaign_hk", "daily_budget", "status"
    )
    hot_campaigns = HotKeys.measure(links, "hub_campaign_hk")
    return hot_campaigns.join(
        links, campaigns, spread_by="lnk_banner_campaign_hk", how="left"
    )


def join_aggregate_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily campaign totals back to each impression."""
    impressions = Facts(spark, data_dir).impressions
    totals = materialize(compute_daily_counts(impressions), "totals")
    details = impressions.select("load_id", *CAMPAIGN_DAY_KEY)
    row_count = totals.count()
    joined = lookup_join(
        details, totals, CAMPAIGN_DAY_KEY, lookup_rows=row_count, spread_by="load_id"
    )
    return joined.select("load_id", *totals.columns)


def join_semi_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose attributes changed in the latest snapshot, with the previous hash diff."""
    snapshots = Facts(spark, data_dir).snapshots(USERS)
    hashed = snapshots.withColumn("hash_diff", diff_hash(snapshots, USERS.columns[1:]))
    latest_load, prior_loads = _split_latest_load(hashed)
    incoming = latest_load.selectExpr("user_id AS new_id", "hash_diff AS new_diff")
    is_changed = F.expr("user_id = new_id AND hash_diff != new_diff")
    current = get_latest_versions(prior_loads, ["user_id"], "load_ts").select(
        "user_id", "hash_diff"
    )
    return current.join(incoming, is_changed, "left_semi")


def join_anti_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the banner IDs that first appear in the latest snapshot."""
    latest_load, prior_loads = _split_latest_load(
        Facts(spark, data_dir).cleansed(BANNERS)
    )
    return rows.distinct_new_rows(latest_load.select("banner_id"), prior_loads)


def join_anti_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user hub rows that have no matching satellite row."""
    vault = build_virtual_vault(spark, data_dir, "hub_user", "sat_user")
    return rows.filter_new_keys(
        vault.table("hub_user"), vault.table("sat_user"), ["hub_user_hk"]
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load's first row per impression key, excluding keys from prior loads."""
    latest_load, prior_loads = _split_latest_load(Facts(spark, data_dir).shows)
    key = SHOWS.business_key
    existing_keys = prior_loads.select(*key).distinct()
    return rows.filter_new_keys(
        rows.first_per_key(latest_load, key, ["load_id"]), existing_keys, key
    ).select(*latest_load.columns)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct session keys in the action feed."""
    return Facts(spark, data_dir).actions.select("user_id", "session_start").distinct()


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user IDs across the four cleansed feeds that reference users."""
    facts = Facts(spark, data_dir)
    feeds = (USERS, SHOWS, ACTIONS, INSTALLS)
    return rows.union_distinct(facts.cleansed(feed).select("user_id") for feed in feeds)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each staging table."""
    facts = Facts(spark, data_dir)
    return checks.count_rows({feed.table: facts.staged(feed) for feed in FEEDS})
