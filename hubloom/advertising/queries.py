"""Queries that incrementally load individual vault tables from staged feeds and read them back."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubloom.advertising.model import HISTORY_SATELLITES, build_advertising_model
from hubloom.functions.times import format_timestamp
from hubloom.operators.rows import union_all
from hubloom.plans.vault_loads import backfill, catch_up
from hubloom.runtime import run_in_parallel, new_scratch_path
from hubloom.vault import Satellite, Vault

AUDIENCE_AS_OF = datetime(2025, 9, 23, 3)
UNKNOWN_ATTRIBUTE = "isn't known"

# Group and join users on the binary hash key, which is half the size of its hex string.
IMPRESSIONS_BY_AUDIENCE = """
WITH details AS (
    SELECT lnk_show_hk, max_by(is_clicked, load_dts) AS clicked
    FROM sat_show_detail
    GROUP BY lnk_show_hk
), per_user AS (
    SELECT unhex(hub_user_hk) AS user_key, count(*) AS impressions, count_if(clicked) AS clicks
    FROM lnk_show JOIN details USING (lnk_show_hk)
    GROUP BY user_key
), in_force AS (
    SELECT unhex(hub_user_hk) AS user_key, segment, tariff
    FROM sat_user
    WHERE load_dts <= :as_of AND :as_of < load_end_dts
), labelled AS (
    SELECT coalesce(segment, :fallback) AS segment, coalesce(tariff, :fallback) AS tariff,
           impressions, clicks
    FROM per_user LEFT JOIN in_force USING (user_key)
)
SELECT segment, tariff, sum(impressions) AS impressions, sum(clicks) AS clicks, count(*) AS users
FROM labelled
GROUP BY segment, tariff
"""


def _create_vault(spark: SparkSession, *tables: str) -> Vault:
    model = build_advertising_model(extended=True).only(*tables)
    return Vault(spark, new_scratch_path(spark, "vault"), model)


def _build_vault_for_table(spark: SparkSession, data_dir: str, table: str) -> Vault:
    return catch_up(_create_vault(spark, table), data_dir)


def _load_vault_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    df = _build_vault_for_table(spark, data_dir, table).table(table)
    if "load_end_dts" in df.columns:
        return df.withColumn("load_end_dts", format_timestamp(F.col("load_end_dts")))
    return df


def hub_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user ids from the user, impression, action and install feeds."""
    return _load_vault_table(spark, data_dir, "hub_user")


def hub_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct banner ids from the banner and impression feeds."""
    return _load_vault_table(spark, data_dir, "hub_banner")


def hub_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct campaign ids from the campaign and impression feeds."""
    return _load_vault_table(spark, data_dir, "hub_campaign")


def hub_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct impression locations, without normalizing their spelling."""
    return _load_vault_table(spark, data_dir, "hub_geo")


def hub_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sessions from the action feed."""
    return _load_vault_table(spark, data_dir, "hub_session")


def lnk_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per impression, linked to its banner, campaign, user and location."""
    return _load_vault_table(spark, data_dir, "lnk_show")


def lnk_install(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per install, linked to its user."""
    return _load_vault_table(spark, data_dir, "lnk_install")


def lnk_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session, linked to its user."""
    return _load_vault_table(spark, data_dir, "lnk_action")


def lnk_banner_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct banner-campaign pairs from the impression feed."""
    return _load_vault_table(spark, data_dir, "lnk_banner_campaign")


def sat_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each user's segment, tariff, and creation and end dates."""
    return _load_vault_table(spark, data_dir, "sat_user")


def sat_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each banner's creative type, message, size and target audience."""
    return _load_vault_table(spark, data_dir, "sat_banner")


def sat_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each campaign's budget and dates, with its status at load time."""
    return _load_vault_table(spark, data_dir, "sat_campaign")


def sat_show_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement, device type, OS and click flag per impression and load."""
    return _load_vault_table(spark, data_dir, "sat_show_detail")


def sat_install_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported source per install and load."""
    return _load_vault_table(spark, data_dir, "sat_install_detail")


def sat_action_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first listed action per session and load."""
    return _load_vault_table(spark, data_dir, "sat_action_detail")


def sat_eff_banner_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effectivity of each banner-campaign link at each run."""
    return _load_vault_table(spark, data_dir, "sat_eff_banner_campaign")


def bsat_show_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression's CPM, CPC and CTR as of the run that first computed them."""
    return _load_vault_table(spark, data_dir, "bsat_show_metrics")


def sat_show_detail_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the new or changed versions of impression details."""
    return _load_vault_table(spark, data_dir, "sat_show_detail_changes").drop(
        "record_source"
    )


def sat_user_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each user was created, deleted or restored across the full snapshots."""
    changes = _load_vault_table(spark, data_dir, "sat_user_presence")
    return changes.select("user_id", "load_dts", "load_end_dts", "change_type")


def sat_session_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each session's ordered actions, flagging the current one."""
    session_key = ["user_id", "session_start"]
    is_current = F.col("load_dts") == F.max("load_dts").over(
        Window.partitionBy("hub_session_hk")
    )
    return _load_vault_table(spark, data_dir, "sat_session_actions").select(
        *session_key,
        "load_dts",
        "action_no",
        "action_type",
        is_current.alias("is_current")
    )


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 merge log for each user, banner and campaign snapshot."""

    def build_merge_log(satellite: Satellite) -> DataFrame:
        log_df = _build_vault_for_table(spark, data_dir, satellite.name).merge_log(
            satellite.name
        )
        return log_df.select(F.lit(satellite.source).alias("table_name"), "*")

    return union_all(
        run_in_parallel(spark, build_merge_log, HISTORY_SATELLITES)
    ).withColumnRenamed("load_dts", "load_ts")


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate impressions by point-in-time user segment and tariff using Spark SQL."""
    vault = backfill(
        _create_vault(spark, "lnk_show", "sat_show_detail", "sat_user"), data_dir
    )
    parameters = {"as_of": AUDIENCE_AS_OF, "fallback": UNKNOWN_ATTRIBUTE}
    return vault.sql(IMPRESSIONS_BY_AUDIENCE, parameters)
