"""Streaming attribution of installs to clicks."""

from collections.abc import Iterable
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubloom.advertising.feeds import INSTALLS, SHOWS
from hubloom.functions.campaigns import is_click
from hubloom.operators.rows import union_all, filter_without_pushdown
from hubloom.operators.timeline import sum_in_range
from hubloom.schema import BIGINT, TIMESTAMP, schema_from_types
from hubloom.sources.increments import EVENT_DAY
from hubloom.streaming.batches import BatchTransaction, BatchTable
from hubloom.streaming.events import deduplicate_events, seen_events_table
from hubloom.streaming.jobs import IncrementalJob
from hubloom.streaming.messages import parse_feed_rows


class ClickInstallJob(IncrementalJob):
    """Matches each install to its user's clicks within ``lookback``, in any arrival order."""

    lookback = timedelta(hours=24)

    _MATCHES = BatchTable(
        "matches",
        schema_from_types(
            user_id=BIGINT,
            install_timestamp=TIMESTAMP,
            clicks=BIGINT,
            click_ts=TIMESTAMP,
            campaign_id=BIGINT,
            banner_id=BIGINT,
        ),
        key=("install_timestamp", "user_id"),
    )

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Union clicks and installs into one stream, where installs have a null ``campaign_id``."""
        clicks = filter_without_pushdown(
            parse_feed_rows(messages, SHOWS), is_click(F.col("is_clicked"))
        )
        installs = parse_feed_rows(messages, INSTALLS, needed=INSTALLS.business_key)
        event_dfs = [
            clicks.selectExpr(
                "user_id", "show_ts AS event_ts", "campaign_id", "banner_id", "geo"
            ),
            installs.selectExpr("user_id", "install_timestamp AS event_ts"),
        ]
        return union_all(event_dfs)

    def apply(self, rows: DataFrame, batch: BatchTransaction) -> None:
        new_events, days = deduplicate_events(rows, "event_ts", batch)
        lookback_days = ceil(self.lookback / timedelta(days=1))
        install_days = _shift_days(days, range(lookback_days + 1))
        click_days = _shift_days(install_days, range(-lookback_days, 1))
        events = batch.read(
            seen_events_table(new_events),
            days=click_days,
            matching=new_events.select("user_id"),
        )
        installs = events.filter(
            F.isnull("campaign_id") & F.col(EVENT_DAY).isin(install_days)
        )
        batch.add(
            self._MATCHES,
            self._matched(installs, events.filter("campaign_id IS NOT NULL")),
        )

    def _matched(self, installs: DataFrame, clicks: DataFrame) -> DataFrame:
        # Bitwise-invert the IDs so that timestamp ties are broken in favor of the lowest ID.
        click_sort_key = F.expr(
            "struct(event_ts, ~campaign_id AS campaign, ~banner_id AS banner)"
        )
        matched = sum_in_range(
            installs.selectExpr("user_id", "event_ts AS install_timestamp"),
            clicks,
            ["user_id"],
            probe_time="install_timestamp",
            event_time="event_ts",
            before=self.lookback,
            after=timedelta(0),
            sums={"clicks": F.lit(1)},
            latest={"click": click_sort_key},
        )
        return matched.withColumn(
            "click", F.expr("if(clicks > 0, click, NULL)")
        ).selectExpr(
            "*",
            "click.event_ts AS click_ts",
            "~click.campaign AS campaign_id",
            "~click.banner AS banner_id",
        )

    def result(self) -> DataFrame:
        """Return each install with its count of matching ``clicks`` and the latest such click."""
        return self._MATCHES.read(self.store)


def _shift_days(days: Iterable[int], offsets: range) -> set[int]:
    return {day + offset for day in days for offset in offsets}
