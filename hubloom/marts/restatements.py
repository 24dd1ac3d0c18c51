"""Incremental daily campaign totals that handle late-arriving and corrected impressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubloom.advertising.facts import impressions
from hubloom.advertising.feeds import EVENT_TIME_COLUMNS, SHOWS
from hubloom.functions.times import instant
from hubloom.marts.campaign_days import CAMPAIGN_DAY_KEY
from hubloom.operators.rows import union_all
from hubloom.operators.versions import get_latest_versions
from hubloom.schema import BIGINT, BOOLEAN, DATE, TIMESTAMP
from hubloom.sources.increments import (
    EVENT_DAY,
    IncrementStore,
    schema_with_event_day,
    to_event_day,
)
from hubloom.sources.loads import LoadExtent, build_load_calendar
from hubloom.vault import RunOrderError
from hubloom.vault.layout import format_increment_id

_IMPRESSION_KEY = list(SHOWS.business_key)

_CHANGES_TABLE = "impression_changes"
_CHANGES_SCHEMA = schema_with_event_day(
    **{name: SHOWS.schema[name].dataType for name in _IMPRESSION_KEY},
    impressions_delta=BIGINT,
    clicks_delta=BIGINT,
)

_TOTALS_TABLE = "campaign_days"
_TOTALS_SCHEMA = schema_with_event_day(
    load_dts=TIMESTAMP,
    campaign_id=BIGINT,
    event_date=DATE,
    impressions=BIGINT,
    clicks=BIGINT,
    impressions_delta=BIGINT,
    clicks_delta=BIGINT,
    is_restatement=BOOLEAN,
)


class CampaignLedger:
    """Persisted totals per campaign and day, with a full change history.

    Each run compares its impressions with those stored for the same days and writes only the
    deltas, so shuffle volume scales with the size of the load rather than the full history.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._store = IncrementStore(spark, root)

    def restatements(self) -> DataFrame:
        """Return the campaign-days changed by each run, with their new totals and deltas."""
        return self._store.read(_TOTALS_TABLE, _TOTALS_SCHEMA).drop(EVENT_DAY)

    def totals(self) -> DataFrame:
        """Return the current impression and click totals per campaign and day."""
        latest_df = get_latest_versions(
            self.restatements(), CAMPAIGN_DAY_KEY, "load_dts"
        )
        return latest_df.select(*CAMPAIGN_DAY_KEY, "impressions", "clicks")

    def catch_up(self, clean_shows_df: DataFrame) -> None:
        """Process each pending load as a separate run, oldest first.

        This is idempotent: loads that are already committed are skipped.

        Raises:
            RunOrderError: if a pending load is older than the latest committed run.
        """
        calendar = build_load_calendar(
            {SHOWS.table: clean_shows_df}, EVENT_TIME_COLUMNS
        )
        committed_ids = self._store.increments()
        pending_loads = [
            load_ts
            for load_ts in calendar
            if format_increment_id(load_ts) not in committed_ids
        ]
        if (
            pending_loads
            and committed_ids
            and format_increment_id(pending_loads[0]) < committed_ids[-1]
        ):
            raise RunOrderError(
                f"run {pending_loads[0]} is older than the stored run {committed_ids[-1]}"
            )
        for load_ts in pending_loads:
            load = calendar[load_ts][SHOWS.table]
            self._apply(load.pick(clean_shows_df), load)

    def _apply(self, clean_shows_df: DataFrame, load: LoadExtent) -> None:
        increment_id = format_increment_id(load.load_ts)
        changes_receipt = self._store.write(
            _CHANGES_TABLE, increment_id, self._changes(clean_shows_df, load)
        )
        changes_df = self._store.read(
            _CHANGES_TABLE, _CHANGES_SCHEMA, receipts=[changes_receipt]
        )
        totals_df = self._new_totals(changes_df, changes_receipt.days)
        totals_df = totals_df.withColumn("load_dts", instant(load.load_ts))
        self._store.commit(
            increment_id,
            [
                changes_receipt,
                self._store.write(_TOTALS_TABLE, increment_id, totals_df),
            ],
        )

    def _changes(self, clean_shows_df: DataFrame, load: LoadExtent) -> DataFrame:
        """Return deltas for the load's impressions that are new or whose click flag changed."""
        keys_df = clean_shows_df.select(
            *_IMPRESSION_KEY, to_event_day(F.col("show_ts")).alias(EVENT_DAY)
        )
        receipts = self._store.receipts()
        stored_changes_df = self._store.read_matching(
            _CHANGES_TABLE,
            _CHANGES_SCHEMA,
            keys_df,
            load.rows,
            receipts=receipts,
            days=load.days,
        )
        stored_clicks_df = stored_changes_df.groupBy(*_IMPRESSION_KEY).agg(
            F.sum("clicks_delta").alias("stored_clicks")
        )
        return (
            impressions(clean_shows_df)
            .join(stored_clicks_df, _IMPRESSION_KEY, "left")
            .select(
                *_IMPRESSION_KEY,
                F.expr("bigint(stored_clicks IS NULL) AS impressions_delta"),
                F.expr("bigint(clicked) - zeroifnull(stored_clicks) AS clicks_delta"),
                to_event_day(F.col("show_ts")).alias(EVENT_DAY),
            )
            .filter("impressions_delta != 0 OR clicks_delta != 0")
        )

    def _new_totals(self, changes_df: DataFrame, days: list[int]) -> DataFrame:
        previous_totals_df = self._store.read(_TOTALS_TABLE, _TOTALS_SCHEMA, days=days)
        return (
            union_all([changes_df, previous_totals_df])
            .groupBy("campaign_id", EVENT_DAY)
            .agg(
                F.expr("sum(impressions_delta) AS impressions"),
                F.expr("sum(clicks_delta) AS clicks"),
                F.expr(
                    "sum(impressions_delta) FILTER (WHERE load_dts IS NULL) impressions_delta"
                ),
                F.expr(
                    "sum(clicks_delta) FILTER (WHERE load_dts IS NULL) clicks_delta"
                ),
                F.expr("count(load_dts) > 0 AS is_restatement"),
            )
            .filter("impressions_delta != 0 OR clicks_delta != 0")
            .withColumn("event_date", F.date_from_unix_date(EVENT_DAY))
        )
