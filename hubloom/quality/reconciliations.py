"""Reconciliation checks for row counts, campaign statuses, CPMs and flight dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubloom.advertising.facts import delivery_count_aggs, delivery_sum_aggs
from hubloom.advertising.feeds import SHOWS
from hubloom.functions.campaigns import campaign_status, is_click
from hubloom.marts.campaign_days import CAMPAIGN_DAY_KEY, daily_metrics_from_vault
from hubloom.operators.rows import all_not_null, union_all
from hubloom.schema import Feed
from hubloom.vault.reader import VaultReader


def check_status_staleness(vault: VaultReader, as_of_date: Column) -> DataFrame:
    """Compare each campaign's stored status with the one its dates imply on ``as_of_date``.

    The stored status goes stale because elapsed time alone does not create a new version.
    """
    current_status = campaign_status(as_of_date, F.col("start_date"), F.col("end_date"))
    campaign_keys_df = vault.table("hub_campaign").select(
        "hub_campaign_hk", "campaign_id"
    )
    return (
        vault.current("sat_campaign")
        .join(campaign_keys_df, "hub_campaign_hk")
        .withColumn("current_status", current_status)
        .selectExpr(
            "campaign_id",
            "load_dts AS version_dts",
            "status AS stored_status",
            "current_status",
            "status != current_status AS is_stale",
        )
    )


def summarize_delivery_by_flight_phase(
    impressions_df: DataFrame, campaigns_df: DataFrame
) -> DataFrame:
    """Aggregate delivery before, during and after each campaign's flight, flagging unknown ones."""
    flight_phase = (
        F.when(F.isnull("start_date"), "unknown_campaign")
        .when(F.col("event_date") > F.col("end_date"), "after_end")
        .when(F.col("event_date") >= F.col("start_date"), "in_flight")
        .otherwise("before_start")
    )
    return (
        impressions_df.groupBy("campaign_id", "event_date")
        .agg(
            *delivery_count_aggs(),
            F.min("show_ts").alias("first"),
            F.max("show_ts").alias("last"),
        )
        .join(campaigns_df, "campaign_id", "left")
        .groupBy("campaign_id", flight_phase.alias("timing"))
        .agg(
            *delivery_sum_aggs(),
            F.count("*").alias("active_days"),
            F.min("first").alias("first_show_ts"),
            F.max("last").alias("last_show_ts"),
        )
    )


def reconcile_batch_and_stream(batch_df: DataFrame, stream_df: DataFrame) -> DataFrame:
    """Count impressions found in staging, the topic or both, and click mismatches, per day.

    A single aggregation over the union both deduplicates and matches the two sources.
    """
    clicked = is_click(F.col("is_clicked"))
    source_dfs = [
        batch_df.select(*SHOWS.business_key, clicked.alias("staged")),
        stream_df.select(*SHOWS.business_key, clicked.alias("topic")),
    ]
    return (
        union_all(source_dfs)
        .groupBy(*SHOWS.business_key)
        .agg(F.max("staged").alias("staged"), F.max("topic").alias("topic"))
        .groupBy(F.to_date("show_ts").alias("event_date"))
        .agg(
            F.expr("count(staged, topic) AS in_both"),
            F.expr("count_if(topic IS NULL) AS staged_only"),
            F.expr("count_if(staged IS NULL) AS topic_only"),
            F.expr("count_if(staged != topic) AS click_mismatches"),
        )
    )


def reconcile_load_counts(
    staged_df: DataFrame, feed: Feed, link_df: DataFrame
) -> DataFrame:
    """Count each load's staged rows by outcome and reconcile the new events against ``link_df``.

    Each row is either dropped as incomplete, a duplicate within its load, a redelivery from an
    earlier load, or a new event. A load ``is_balanced`` if the number of rows inserted into the
    link equals the number of new events.
    """
    first_load_ts = F.min("load_ts").over(
        Window.partitionBy(*feed.business_key, "complete")
    )
    event_counts_df = (
        staged_df.groupBy(
            *feed.business_key,
            all_not_null(feed.essential).alias("complete"),
            "load_ts",
        )
        .agg(F.count("*").alias("copies"))
        .select(
            "load_ts",
            "complete",
            "copies",
            (F.col("load_ts") == first_load_ts).alias("is_new"),
        )
    )
    return (
        union_all(
            [event_counts_df, link_df.selectExpr("load_dts AS load_ts", "0 AS copies")]
        )
        .groupBy("load_ts")
        .agg(
            F.expr("sum(copies) AS staged_rows"),
            F.expr("sum(if(complete, 0, copies)) AS dropped_rows"),
            F.expr("sum(if(complete, copies - 1, 0)) AS repeated_rows"),
            F.expr("count_if(complete AND NOT is_new) AS redelivered_events"),
            F.expr("count_if(complete AND is_new) AS new_events"),
            F.expr("count_if(copies = 0) AS stored_events"),
        )
        .withColumn("is_balanced", F.expr("new_events = stored_events"))
    )


def compute_cpm_drift(vault: VaultReader) -> DataFrame:
    """Compare the current CPM with the CPMs stored on impressions, per campaign and day.

    Stored metrics are never updated, so late impressions, redeliveries and budget changes make them
    stale. ``outdated_impressions`` counts impressions whose stored CPM differs from the current one.
    """
    event_date = F.to_date("event_timestamp").alias("event_date")
    return (
        vault.table("bsat_show_metrics")
        .join(vault.table("lnk_show"), "lnk_show_hk")
        .groupBy("hub_campaign_hk", event_date, "cpm_calculated")
        .agg(F.count("*").alias("scored"))
        .join(vault.table("hub_campaign"), "hub_campaign_hk")
        .join(daily_metrics_from_vault(vault), CAMPAIGN_DAY_KEY)
        .groupBy(*CAMPAIGN_DAY_KEY, "impressions", "cpm")
        .agg(
            F.min("cpm_calculated").alias("lowest_stored_cpm"),
            F.max("cpm_calculated").alias("highest_stored_cpm"),
            F.expr(
                "sum(if(cpm_calculated <=> cpm, 0, scored)) AS outdated_impressions"
            ),
        )
    )
