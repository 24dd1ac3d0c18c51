"""Streaming delivery and cost metrics per campaign and hour."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubloom.advertising.facts import delivery_sum_aggs
from hubloom.functions.campaigns import PRICE_TYPE, cpc, cpm
from hubloom.functions.times import start_of_hour
from hubloom.operators.rows import union_all
from hubloom.runtime import materialize
from hubloom.schema import BIGINT, TIMESTAMP
from hubloom.sources.increments import EVENT_DAY, schema_with_event_day
from hubloom.streaming.batches import BatchTransaction, BatchTable
from hubloom.streaming.events import to_delivery_events, deduplicate_events
from hubloom.streaming.jobs import IncrementalJob


class CampaignMetricsJob(IncrementalJob):
    """Maintains each campaign's hourly impressions and clicks, and its day-to-date CPM and CPC.

    Budgets are snapshotted from ``campaigns`` when the job is created, so the source table can be
    overwritten while it runs. Budget changes take effect on the next start.
    """

    _HOUR = ["campaign_id", "hour_start"]
    _HOURS = BatchTable(
        "hours",
        schema_with_event_day(
            campaign_id=BIGINT,
            hour_start=TIMESTAMP,
            impressions=BIGINT,
            clicks=BIGINT,
            day_cpm=PRICE_TYPE,
            day_cpc=PRICE_TYPE,
        ),
        key=_HOUR,
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        progress: str | None = None,
        *,
        campaigns: DataFrame
    ):
        super().__init__(spark, root, progress)
        self._budgets = materialize(
            campaigns.select("campaign_id", "daily_budget"), "budgets"
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return to_delivery_events(messages)

    def apply(self, rows: DataFrame, batch: BatchTransaction) -> None:
        new_events, days = deduplicate_events(rows, "show_ts", batch)
        extra_cols = {
            "hour_start": start_of_hour(F.col("show_ts")),
            "is_new": F.lit(True),
        }
        day_to_date_window = Window.partitionBy("campaign_id", EVENT_DAY).orderBy(
            "hour_start"
        )
        budget = F.col("daily_budget")
        hourly_metrics = (
            union_all(
                [batch.read(self._HOURS, days=days), new_events.withColumns(extra_cols)]
            )
            .groupBy(*self._HOUR, EVENT_DAY)
            .agg(*delivery_sum_aggs(), F.max("is_new").alias("is_new"))
            .join(self._budgets, "campaign_id", "left")
            .withColumns(
                {
                    "day_cpm": cpm(
                        budget, F.sum("impressions").over(day_to_date_window)
                    ),
                    "day_cpc": cpc(budget, F.sum("clicks").over(day_to_date_window)),
                    "changed": F.max("is_new").over(day_to_date_window),
                }
            )
        )
        batch.add(self._HOURS, hourly_metrics.filter("changed"))

    def result(self) -> DataFrame:
        """Return current metrics per campaign and hour. CPM and CPC are null without a budget."""
        return self._HOURS.read(self.store).drop(EVENT_DAY)
