"""Streaming jobs that load vault tables incrementally, directly from the topic."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hubloom.advertising.feeds import EVENT_TIME_COLUMNS, FEEDS, SHOWS, USERS
from hubloom.advertising.model import build_advertising_model
from hubloom.functions.times import period_number
from hubloom.operators.rows import union_all
from hubloom.operators.timeline import with_adjacent_value, with_row_number
from hubloom.schema import BIGINT, BOOLEAN, INT, TIMESTAMP
from hubloom.sources.increments import EVENT_DAY, schema_with_event_day, to_event_day
from hubloom.sources.loads import build_load_calendar
from hubloom.sources.tables import empty_table
from hubloom.streaming.batches import BatchTransaction, BatchTable
from hubloom.streaming.jobs import IncrementalJob, TopicJob
from hubloom.streaming.messages import parse_feed_rows
from hubloom.vault import Vault

_USER_KEY = ["user_id"]
_SENT_ORDER = ["sent_ts", "partition_id", "msg_offset"]


class ShowLinkJob(TopicJob):
    """Loads the impression link and its four hubs, with one vault run per micro-batch.

    The load timestamp is the batch timestamp, which Spark checkpoints before the batch starts.
    Replays are therefore idempotent: they map to the same run, which the vault resumes or skips.
    """

    def __init__(self, spark: SparkSession, root: str, progress: str | None = None):
        super().__init__(spark, root, progress)
        model = build_advertising_model()
        self._hubs = model["lnk_show"].parents
        self.vault = Vault(spark, root, model.only("lnk_show", *self._hubs))
        self._no_rows = {
            feed.table: empty_table(spark, feed.schema)
            for feed in FEEDS
            if feed.table in self.vault.model.sources
        }

    def prepare(self, messages: DataFrame) -> DataFrame:
        batch_ts = F.current_timestamp().cast("timestamp_ntz")
        return parse_feed_rows(messages, SHOWS).select(
            *SHOWS.business_key, batch_ts.alias("load_ts")
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        rows.persist()
        try:
            for load_ts, coverage in build_load_calendar(
                {SHOWS.table: rows}, EVENT_TIME_COLUMNS
            ).items():
                if self.vault.is_due(load_ts):
                    sources = self._no_rows | {SHOWS.table: rows}
                    run = self.vault.begin(sources, load_ts, coverage=coverage)
                    run.write(self._hubs)
                    run.commit()
                    self.vault.consolidate(self.parts_per_merge)
        finally:
            rows.unpersist()

    def result(self) -> DataFrame:
        """Return the impression link table. Its hubs are available through :attr:`vault`."""
        return self.vault.table("lnk_show")


class UserHistoryJob(IncrementalJob):
    """Maintains each user's SCD Type 2 history, ordered by the time updates were sent.

    A late-arriving update can split a version or make the next one redundant. All updates are
    therefore retained, and each batch re-evaluates its users' updates from the batch's earliest
    day onward. The stored versions are sufficient for the history before that day.
    """

    _ATTRIBUTES = USERS.columns[1:]
    _UPDATES = BatchTable(
        "updates",
        schema_with_event_day(
            sent_ts=TIMESTAMP,
            partition_id=INT,
            msg_offset=BIGINT,
            **{field.name: field.type for field in USERS.fields},
        ),
    )
    _VERSIONS = BatchTable(
        "versions",
        StructType([*_UPDATES.columns, StructField("starts_version", BOOLEAN)]),
        key=("msg_offset", "partition_id"),
    )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return parse_feed_rows(messages, USERS).withColumn(
            EVENT_DAY, to_event_day(F.col("sent_ts"))
        )

    def apply(self, rows: DataFrame, batch: BatchTransaction) -> None:
        new_updates, days = batch.add(self._UPDATES, rows)
        if not days:
            return
        user_ids = new_updates.select("user_id")
        affected_days = batch.days_since(self._UPDATES, min(days))
        candidates = [
            batch.read(self._UPDATES, days=affected_days, matching=user_ids),
            batch.read(self._VERSIONS, matching=user_ids),
        ]
        updates = (
            union_all(candidates)
            .groupBy(*self._UPDATES.columns.names)
            .agg(F.expr("count_if(starts_version) > 0 AS started_version"))
        )
        attributes = F.struct(*self._ATTRIBUTES)
        changed = (
            with_adjacent_value(
                updates,
                _USER_KEY,
                _SENT_ORDER,
                "previous",
                attributes,
                slices=_sent_second(),
            )
            .withColumn("starts_version", ~attributes.eqNullSafe(F.col("previous")))
            .filter("starts_version != started_version")
        )
        batch.add(self._VERSIONS, changed)

    def result(self) -> DataFrame:
        """Return each user's numbered versions, each valid from its send time until the next."""
        versions = self._VERSIONS.read(self.store).filter("starts_version")
        sent_ts = F.col("sent_ts")
        time_bucket = _sent_second()
        numbered = with_row_number(
            versions, _USER_KEY, _SENT_ORDER, "version_no", slices=time_bucket
        )
        end_dated = with_adjacent_value(
            numbered,
            _USER_KEY,
            _SENT_ORDER,
            "valid_to",
            sent_ts,
            following=True,
            slices=time_bucket,
        )
        return end_dated.selectExpr(
            "user_id",
            "int(version_no)",
            "sent_ts AS valid_from",
            "valid_to",
            *self._ATTRIBUTES,
        )


def _sent_second() -> Column:
    """Bucket updates by the second, because a full snapshot is sent within minutes."""
    return period_number(F.col("sent_ts"), timedelta(seconds=1))
