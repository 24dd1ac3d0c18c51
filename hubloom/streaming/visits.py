"""Streaming sessionization of impressions into visits."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hubloom.advertising.facts import delivery_sum_aggs
from hubloom.functions.times import period_number, interval_literal
from hubloom.operators.rows import union_all
from hubloom.schema import BIGINT, BOOLEAN, TIMESTAMP
from hubloom.sources.increments import EVENT_DAY, schema_with_event_day, to_event_day
from hubloom.streaming.batches import BatchTransaction, BatchTable
from hubloom.streaming.events import to_delivery_events, deduplicate_events
from hubloom.streaming.jobs import IncrementalJob


class VisitJob(IncrementalJob):
    """Groups each user's impressions into visits that end after more than ``gap`` of inactivity.

    Impressions in the same tumbling window of length ``gap`` always share a visit. Each batch is
    pre-aggregated into one partial visit per window, so the number of rows per user is bounded by
    the time range rather than the event count.
    """

    gap = timedelta(minutes=30)

    _VISITS = BatchTable(
        "visits",
        schema_with_event_day(
            user_id=BIGINT,
            visit_start=TIMESTAMP,
            visit_end=TIMESTAMP,
            impressions=BIGINT,
            clicks=BIGINT,
            campaign_ids=ArrayType(BIGINT),
            absorbed=BOOLEAN,
        ),
        key=("user_id", "visit_start"),
    )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return to_delivery_events(messages)

    def apply(self, rows: DataFrame, batch: BatchTransaction) -> None:
        event_time = F.col("show_ts")
        new_events, days = deduplicate_events(rows, "show_ts", batch)
        partial_visits = new_events.groupBy(
            "user_id", period_number(event_time, self.gap), EVENT_DAY
        ).agg(
            F.min(event_time).alias("visit_start"),
            F.max(event_time).alias("visit_end"),
            *delivery_sum_aggs(),
            F.collect_set("campaign_id").alias("campaign_ids"),
        )
        if days:
            # Visits are dated by their end time; those that ended well before this batch cannot
            # be extended, so skip reading them.
            open_days = batch.days_since(self._VISITS, min(days) - self.gap.days - 1)
            stored = batch.read(
                self._VISITS, days=open_days, matching=new_events.select("user_id")
            )
            candidates = union_all([stored.filter("NOT absorbed"), partial_visits])
            batch.add(self._VISITS, self._merged(candidates))

    def _merged(self, visits: DataFrame) -> DataFrame:
        """Merge visits at most ``gap`` apart, and tombstone stored visits whose start changes.

        On input, ``absorbed`` is false for stored visits and null for the batch's partial visits.
        """
        user_window = Window.partitionBy("user_id").orderBy("visit_start")
        previous_end = F.max("visit_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = F.col("visit_start") <= previous_end + interval_literal(
            self.gap
        )
        new_visit_start = F.when(is_within_gap, None).otherwise(F.col("visit_start"))
        return (
            visits.withColumn("opening", new_visit_start)
            .withColumn("opening", F.max("opening").over(user_window))
            .groupBy("user_id", "opening")
            .agg(
                F.max("visit_end").alias("visit_end"),
                *delivery_sum_aggs(),
                F.expr(
                    "array_distinct(flatten(collect_set(campaign_ids))) AS campaign_ids"
                ),
                F.expr(
                    "collect_list(visit_start) FILTER (WHERE NOT absorbed) AS starts"
                ),
                F.expr("bool_or(absorbed IS NULL) AS changed"),
            )
            .filter("changed")
            .withColumn(
                "visit_start", F.explode(F.array_union("starts", F.array("opening")))
            )
            .withColumn("absorbed", F.expr("visit_start != opening"))
            .withColumn(EVENT_DAY, to_event_day(F.col("visit_end")))
        )

    def result(self) -> DataFrame:
        """Return each visit's start, end and impression, click and distinct campaign counts."""
        return (
            self._VISITS.read(self.store)
            .filter("NOT absorbed")
            .withColumn("campaigns", F.size("campaign_ids").cast("bigint"))
            .drop("campaign_ids", "absorbed", EVENT_DAY)
        )
