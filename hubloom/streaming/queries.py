"""Streaming queries that run each job over a replay of an archived topic until it is drained."""

from dataclasses import replace
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubloom.advertising.facts import Facts
from hubloom.marts.campaign_days import daily_metrics_from_vault
from hubloom.plans.warehouse import Warehouse
from hubloom.runtime import new_scratch_path
from hubloom.sources.archives import (
    DELIVERY_TIME,
    read_archived_lines,
    read_archived_messages,
    build_replay_topic,
    unpack_lines,
    with_archived_line_numbers,
)
from hubloom.sources.topics import FolderTopic, Pacing
from hubloom.streaming.campaign_hours import CampaignMetricsJob
from hubloom.streaming.click_installs import ClickInstallJob
from hubloom.streaming.compaction import compact
from hubloom.streaming.frequency_caps import FrequencyCapJob
from hubloom.streaming.jobs import TopicJob
from hubloom.streaming.landing import LandingJob
from hubloom.streaming.messages import SOURCE_FIELD, decode
from hubloom.streaming.publishing import publish_files
from hubloom.streaming.recovery import simulate_landing_restart
from hubloom.streaming.routing import ArchiveJob, DeadLetterJob, FieldCatalogJob
from hubloom.streaming.to_staging import stage_landed
from hubloom.streaming.vault_feeds import ShowLinkJob, UserHistoryJob
from hubloom.streaming.visits import VisitJob
from hubloom.streaming.zone import LandingZone

REPLAY_BATCHES = 3

_PUBLISHED_SEGMENT = 1_000_000

Job = TypeVar("Job", bound=TopicJob)


def _build_replay(spark: SparkSession, data_dir: str) -> tuple[FolderTopic, Pacing]:
    return build_replay_topic(read_archived_messages(spark, data_dir), REPLAY_BATCHES)


def _run_to_completion(
    kind: type[Job], spark: SparkSession, data_dir: str, **options: Any
) -> Job:
    job = kind(spark, new_scratch_path(spark, "stream"), **options)
    job.drain(*_build_replay(spark, data_dir))
    return job


def _build_landing_zone(spark: SparkSession, data_dir: str) -> LandingZone:
    return LandingZone(spark, _run_to_completion(LandingJob, spark, data_dir).root)


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each CSV record as a message, then read the topic and return the decoded fields."""
    lines = read_archived_lines(spark, data_dir)
    topic = FolderTopic(new_scratch_path(spark, "topic"), _PUBLISHED_SEGMENT)
    publish_files(spark, unpack_lines(lines), topic)
    messages = topic.read(spark).selectExpr(
        "headers.folder AS folder",
        "headers.file_name AS file_name",
        "bigint(headers.line_no) AS line_no",
        "msg_key",
        "msg_value",
    )
    return decode(with_archived_line_numbers(messages, lines)).selectExpr(
        "bigint(folder) AS folder_id",
        "msg_key",
        "line_no",
        "inline(map_entries(fields)) AS (field_name, field_value)",
    )


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset and return each message exactly once."""
    return _run_to_completion(ArchiveJob, spark, data_dir).result()


def stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's source and payload fields, or one row of nulls if it has none."""
    payload = F.map_filter("fields", lambda name, _: name != SOURCE_FIELD)
    fields = F.explode_outer(payload).alias("field_name", "field_value")
    decoded = decode(stream_source(spark, data_dir))
    return decoded.select("partition_id", "msg_offset", "source", fields)


def stream_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source under which each message was written to the landing zone."""
    return _build_landing_zone(spark, data_dir).origins().drop("flush")


def stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's running total of landed messages after the last flush."""
    flushes = _run_to_completion(LandingJob, spark, data_dir).result()
    return flushes.groupBy("source").agg(F.max("running_total").alias("messages"))


def stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic to Parquet partitioned by source, and read back all non-null values."""
    return _build_landing_zone(spark, data_dir).field_values()


def stream_landing_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the landed offsets per source and partition after a crash and two restarts."""
    root = new_scratch_path(spark, "landing")
    simulate_landing_restart(spark, *_build_replay(spark, data_dir), root)
    return (
        LandingZone(spark, root)
        .origins()
        .groupBy("source", "partition_id")
        .agg(
            F.count("*").alias("landed_rows"),
            F.count_distinct("msg_offset").alias("distinct_offsets"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def stream_microbatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic in size-limited flushes and return flush statistics per source.

    The default limit is raised for a large topic so that its replay takes only a few flushes.
    """
    topic, config = _build_replay(spark, data_dir)
    config = replace(config, max_messages=max(config.max_messages, Pacing.max_messages))
    job = LandingJob(spark, new_scratch_path(spark, "landing"))
    job.drain(topic, config)
    return (
        job.result()
        .groupBy("source")
        .agg(
            F.sum("messages").alias("messages"),
            F.count("*").alias("flushes"),
            F.max("messages").alias("largest_flush"),
        )
        .withColumn("flush_limit", F.lit(config.max_messages).cast("bigint"))
    )


def landing_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landed messages and return staged and rejected counts per feed and day."""
    return stage_landed(
        _build_landing_zone(spark, data_dir),
        new_scratch_path(spark, "staging"),
        DELIVERY_TIME,
    )


def landing_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic through every layer and return daily campaign cost metrics from the vault."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.load_landed(_build_landing_zone(spark, data_dir), DELIVERY_TIME)
    return daily_metrics_from_vault(warehouse.vault)


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed files per source and day, and return their row and value counts."""
    return compact(_build_landing_zone(spark, data_dir))


def stream_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields discovered for each source, with their counts and first-seen times."""
    return _run_to_completion(FieldCatalogJob, spark, data_dir).result()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that cannot be routed to a known feed, with the reason."""
    return _run_to_completion(DeadLetterJob, spark, data_dir).result()


def stream_lnk_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impression link table loaded from the topic."""
    return (
        _run_to_completion(ShowLinkJob, spark, data_dir)
        .result()
        .drop("load_dts", "record_source")
    )


def stream_sat_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users' SCD Type 2 history, with late-arriving updates applied in send order."""
    return _run_to_completion(UserHistoryJob, spark, data_dir).result()


def stream_campaign_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly delivery counts and day-to-date CPM and CPC per campaign."""
    campaigns = Facts(spark, data_dir).campaigns
    return _run_to_completion(
        CampaignMetricsJob, spark, data_dir, campaigns=campaigns
    ).result()


def stream_click_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed installs joined to the user's clicks in the preceding 24 hours."""
    return _run_to_completion(ClickInstallJob, spark, data_dir).result()


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions, split wherever inactivity exceeds 30 minutes."""
    return _run_to_completion(VisitJob, spark, data_dir).result()


def stream_frequency_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who were shown the same campaign more than three times in a day."""
    return _run_to_completion(FrequencyCapJob, spark, data_dir).result()
