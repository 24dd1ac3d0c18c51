"""Topic-level jobs: raw message archiving, per-source field profiling and dead-letter handling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hubloom.advertising.feeds import FEEDS
from hubloom.schema import BIGINT, TEXT, TIMESTAMP, schema_from_types
from hubloom.sources.topics import MESSAGE_SCHEMA
from hubloom.streaming.batches import BatchTransaction, BatchTable
from hubloom.streaming.jobs import IncrementalJob
from hubloom.streaming.messages import SOURCE_FIELD, decode, find_unroutable_messages


class ArchiveJob(IncrementalJob):
    """Archives every raw message so that it can be replayed after the topic's retention expires."""

    _MESSAGES = BatchTable("messages", MESSAGE_SCHEMA)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages

    def apply(self, rows: DataFrame, batch: BatchTransaction) -> None:
        batch.add(self._MESSAGES, rows)

    def result(self) -> DataFrame:
        """Return all messages consumed so far."""
        return self._MESSAGES.read(self.store)


class FieldCatalogJob(IncrementalJob):
    """Maintains running statistics for every field of every source."""

    output_mode = "update"

    _FIELDS = BatchTable(
        "fields",
        schema_from_types(
            source=TEXT,
            field_name=TEXT,
            messages=BIGINT,
            null_values=BIGINT,
            empty_values=BIGINT,
            first_sent_ts=TIMESTAMP,
            last_sent_ts=TIMESTAMP,
        ),
        key=("field_name", "source"),
    )

    def prepare(self, messages: DataFrame) -> DataFrame:
        # Append a null-key sentinel entry to each message to count the messages per source.
        entries = "array_append(map_entries(fields), (string(NULL) AS key, string(NULL) AS value))"
        return (
            decode(messages)
            .selectExpr("source", "sent_ts", f"inline({entries}) AS (field_name, text)")
            .filter(~F.col("field_name").eqNullSafe(SOURCE_FIELD))
            .groupBy("source", "field_name")
            .agg(
                F.expr("count(*) AS messages"),
                F.expr("count_if(text IS NULL) AS null_values"),
                F.expr("count_if(text = '') AS empty_values"),
                F.expr("min(sent_ts) AS first_sent_ts"),
                F.expr("max(sent_ts) AS last_sent_ts"),
            )
        )

    def apply(self, rows: DataFrame, batch: BatchTransaction) -> None:
        batch.add(self._FIELDS, rows)

    def result(self) -> DataFrame:
        """Return counts, first and last send times and ``source_messages`` per source and field."""
        source_total = F.max("messages").over(Window.partitionBy("source"))
        field_stats = self._FIELDS.read(self.store).withColumn(
            "source_messages", source_total
        )
        return field_stats.filter("field_name IS NOT NULL")


class DeadLetterJob(IncrementalJob):
    """Writes messages that match no known feed to a dead-letter table for repair and replay."""

    _LETTERS = BatchTable(
        "letters", StructType([*MESSAGE_SCHEMA, StructField("reason", TEXT)])
    )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return find_unroutable_messages(messages, FEEDS)

    def apply(self, rows: DataFrame, batch: BatchTransaction) -> None:
        batch.add(self._LETTERS, rows)

    def result(self) -> DataFrame:
        """Return each dead-letter message once, unchanged, with its ``reason``."""
        return self._LETTERS.read(self.store)
