"""Query helpers on top of the vault: the current users and a point-in-time table."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubloom.functions.times import timestamp_array_literal
from hubloom.operators.skew import lookup_join
from hubloom.runtime import run_in_parallel, materialize
from hubloom.vault.reader import VaultReader

_USER_ATTRIBUTES = ["segment", "tariff", "date_create", "date_end", "is_active"]


def get_current_users(vault: VaultReader) -> DataFrame:
    """Return every known user with the attributes of their current version, if any."""
    version_struct = F.struct(F.col("load_dts").alias("version_dts"), *_USER_ATTRIBUTES)
    latest_versions_df = (
        vault.table("sat_user")
        .groupBy("hub_user_hk")
        .agg(
            F.count("*").alias("versions"),
            F.max_by(version_struct, "load_dts").alias("open"),
        )
    )
    return (
        vault.table("hub_user")
        .join(latest_versions_df, "hub_user_hk", "left")
        .fillna(0, ["versions"])
        .selectExpr("user_id", "load_dts AS first_seen_dts", "versions", "open.*")
    )


def build_banner_campaign_pit(
    vault: VaultReader, snapshot_times: Iterable[datetime]
) -> DataFrame:
    """Build the point-in-time (PIT) table for banner-campaign links.

    Each row identifies the banner and campaign versions in effect for a link at a snapshot time.
    This turns an as-of query for a run into an equi-join on each satellite's primary key.
    """
    entities = ("banner", "campaign")
    lookup_dfs = run_in_parallel(
        vault.spark,
        lambda entity: materialize(_collect_version_times(vault, entity), entity),
        entities,
    )
    pit_df = links_df = vault.table("lnk_banner_campaign")
    for entity, versions_df in zip(entities, lookup_dfs):
        # Row size grows with the version array, so count each version as a row when sizing the lookup.
        size_df = versions_df.agg(
            F.sum(F.coalesce(F.array_size(f"{entity}_versions"), F.lit(1)))
        )
        pit_df = lookup_join(
            pit_df,
            versions_df,
            [f"hub_{entity}_hk"],
            lookup_rows=size_df.first()[0] or 0,
            spread_by="lnk_banner_campaign_hk",
            distributed_like=links_df,
        )
    return (
        pit_df.withColumn(
            "snapshot_dts", F.explode(timestamp_array_literal(snapshot_times))
        )
        .filter("snapshot_dts >= load_dts")
        .selectExpr(
            "snapshot_dts",
            "banner_id",
            "campaign_id",
            "array_max(filter(banner_versions, dts -> dts <= snapshot_dts)) AS sat_banner_dts",
            "array_max(filter(campaign_versions, dts -> dts <= snapshot_dts)) AS sat_campaign_dts",
        )
    )


def _collect_version_times(vault: VaultReader, entity: str) -> DataFrame:
    """Return each hub ID with an array of its version start times (at most one per run)."""
    hash_key = f"hub_{entity}_hk"
    version_times = F.collect_list("load_dts").alias(f"{entity}_versions")
    versions_df = vault.table(f"sat_{entity}").groupBy(hash_key).agg(version_times)
    return (
        vault.table(f"hub_{entity}")
        .select(hash_key, f"{entity}_id")
        .join(versions_df, hash_key, "left")
    )
