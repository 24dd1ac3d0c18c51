"""Load the staging tables from the landing zone so that streamed data can feed the vault."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubloom.advertising.feeds import DIMENSION_FEEDS, FEEDS
from hubloom.functions.times import instant
from hubloom.operators.constraints import raise_on_violations
from hubloom.operators.fields import first_validation_error, with_typed_fields
from hubloom.operators.rows import all_not_null, union_all, filter_without_pushdown
from hubloom.runtime import run_in_parallel, materialize
from hubloom.schema import Feed
from hubloom.sources.tables import read_table, replace_table
from hubloom.streaming.zone import LandingZone

_LINEAGE_COLUMNS = ["partition_id", "msg_offset", "sent_ts", "flush"]


def rejects_table_name(feed: Feed) -> str:
    """Return the name of the table that holds a feed's rejected messages."""
    return f"{feed.table}_rejects"


def stage_landed(
    zone: LandingZone,
    staging_dir: str,
    load_ts: datetime,
    feeds: Sequence[Feed] = FEEDS,
    *,
    flushes: range | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the staging tables with the landed messages that match their feed's schema.

    Invalid messages are quarantined individually, with their raw values and validation error.
    Dimension rows are re-sent repeatedly, and deduplication within a load keeps the lowest
    ``load_id`` per business key, so the most recently sent row is assigned the lowest.

    Args:
        flushes: the flushes to stage. Defaults to all.
        strict: raise before any table is modified if a message is invalid.

    Returns:
        Counts per ``feed`` and ``sent_date``: ``landed_rows``, ``staged_rows``, ``rejected_rows``
        and ``complete_rows`` (staged rows with no nulls).
    """
    spark = zone.spark
    validated = dict(
        zip(
            feeds,
            run_in_parallel(
                spark, lambda f: _validate_messages(zone, f, flushes), feeds
            ),
        )
    )
    if strict:
        for feed, messages in validated.items():
            raise_on_violations(
                _select_rejected_rows(messages, feed),
                f"messages of {feed.stem} do not fit",
            )

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        """Write in the zone's case-sensitive session, and read back in the caller's session."""
        return read_table(
            spark, staging_dir, name, replace_table(df, staging_dir, name).schema
        )

    def stage_feed(feed: Feed) -> DataFrame:
        staged = write_and_reload(
            _select_staged_rows(validated[feed], feed, load_ts), feed.table
        )
        rejected = write_and_reload(
            _select_rejected_rows(validated[feed], feed), rejects_table_name(feed)
        )
        landed = zone.read(feed.stem, [], flushes).selectExpr(
            "date(_source.sent_ts) AS sent_date"
        )
        metric_inputs = [
            materialize(landed.groupBy("sent_date").count(), "landed", spark),
            staged.select(_sent_date(), all_not_null(feed.columns).alias("complete")),
            rejected.select(_sent_date(), "fault"),
        ]
        return union_all(metric_inputs).withColumn("feed", F.lit(feed.stem))

    return (
        union_all(run_in_parallel(spark, stage_feed, feeds))
        .groupBy("feed", "sent_date")
        .agg(
            F.expr("zeroifnull(sum(count)) AS landed_rows"),
            F.expr("count(complete) AS staged_rows"),
            F.expr("count(fault) AS rejected_rows"),
            F.expr("count_if(complete) AS complete_rows"),
        )
    )


def _sent_date() -> Column:
    return F.to_date("sent_ts").alias("sent_date")


def _raw_column_names(feed: Feed) -> list[str]:
    return [f"raw_{name}" for name in feed.columns]


def _validate_messages(
    zone: LandingZone, feed: Feed, flushes: range | None
) -> DataFrame:
    """Return a feed's landed messages with raw and typed fields, and any error in ``why``."""
    landed = zone.read(feed.stem, [field.header for field in feed.fields], flushes)
    raw_columns = _raw_column_names(feed)
    raw = landed.toDF("origin", *raw_columns).select("origin.*", *raw_columns)
    typed = with_typed_fields(raw, feed.fields, F.array(*raw_columns))
    return typed.withColumn("why", first_validation_error(feed.fields))


def _select_rejected_rows(validated: DataFrame, feed: Feed) -> DataFrame:
    return filter_without_pushdown(validated, F.isnotnull("why")).select(
        *_LINEAGE_COLUMNS, "why.*", *_raw_column_names(feed)
    )


def _select_staged_rows(
    validated: DataFrame, feed: Feed, load_ts: datetime
) -> DataFrame:
    # The id ranges are safe to broadcast: one row per topic partition, regardless of data volume.
    valid = (
        filter_without_pushdown(validated, F.isnull("why"))
        .join(F.broadcast(_allocate_id_ranges(validated)), "partition_id")
        .withColumn("load_id", F.expr("last_id - (last_offset - msg_offset)"))
    )
    if feed in DIMENSION_FEEDS:
        latest_id = F.expr("max_by(load_id, struct(sent_ts, load_id)) AS load_id")
        latest = (
            valid.groupBy(*feed.business_key)
            .agg(latest_id)
            .selectExpr("load_id", "0 shift")
        )
        shifted_id = F.expr("load_id + coalesce(shift, all_ids)")
        valid = valid.join(latest, "load_id", "left").withColumn("load_id", shifted_id)
    return valid.select(
        "load_id", instant(load_ts).alias("load_ts"), *feed.columns, *_LINEAGE_COLUMNS
    )


def _allocate_id_ranges(messages: DataFrame) -> DataFrame:
    """Assign consecutive id ranges to the topic partitions, preserving offset order."""
    running_window = Window.partitionBy("source").orderBy("partition_id")
    id_count = F.sum(F.expr("last_offset - first_offset + 1"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        messages.groupBy("source", "partition_id")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        .withColumns(
            {
                "last_id": id_count.over(running_window),
                "all_ids": id_count.over(full_window),
            }
        )
        .select("partition_id", "last_offset", "last_id", "all_ids")
    )
