"""Streaming detection of frequency cap violations per user and campaign."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hubloom.advertising.feeds import SHOWS
from hubloom.operators.rows import union_all
from hubloom.schema import BIGINT, TIMESTAMP
from hubloom.sources.increments import EVENT_DAY, schema_with_event_day
from hubloom.streaming.batches import BatchTransaction, BatchTable
from hubloom.streaming.events import deduplicate_events
from hubloom.streaming.jobs import IncrementalJob
from hubloom.streaming.messages import parse_feed_rows


class FrequencyCapJob(IncrementalJob):
    """Finds users who are shown the same campaign more than ``cap`` times in a day.

    Stores an impression count and only the earliest ``cap + 1`` timestamps per user, campaign
    and day.
    """

    cap = 3

    _GROUP = ["user_id", "campaign_id", EVENT_DAY]
    _EXPOSURES = BatchTable(
        "exposures",
        schema_with_event_day(
            user_id=BIGINT,
            campaign_id=BIGINT,
            impressions=BIGINT,
            times=ArrayType(TIMESTAMP),
        ),
        key=_GROUP,
    )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return parse_feed_rows(messages, SHOWS).select(*SHOWS.business_key)

    def apply(self, rows: DataFrame, batch: BatchTransaction) -> None:
        new_events, days = deduplicate_events(rows, "show_ts", batch)
        row_number = F.row_number().over(
            Window.partitionBy(*self._GROUP).orderBy("show_ts")
        )
        earliest_events = new_events.withColumn("position", row_number).filter(
            F.col("position") <= self.cap + 1
        )
        exposure_dfs = [
            batch.read(
                self._EXPOSURES, days=days, matching=new_events.select(*self._GROUP)
            ),
            new_events.selectExpr(*self._GROUP, "1 AS impressions"),
            earliest_events.selectExpr(*self._GROUP, "array(show_ts) AS times"),
        ]
        earliest_times = F.slice(
            F.sort_array(F.flatten(F.collect_list("times"))), 1, self.cap + 1
        )
        aggs = F.sum("impressions").alias("impressions"), earliest_times.alias("times")
        batch.add(
            self._EXPOSURES, union_all(exposure_dfs).groupBy(*self._GROUP).agg(*aggs)
        )

    def result(self) -> DataFrame:
        """Return each user, campaign and day over the cap, with the time the cap was exceeded."""
        return (
            self._EXPOSURES.read(self.store)
            .filter(F.col("impressions") > self.cap)
            .select(
                "user_id",
                "campaign_id",
                F.date_from_unix_date(EVENT_DAY).alias("event_date"),
                "impressions",
                F.get("times", self.cap).alias("exceeded_ts"),
            )
        )
