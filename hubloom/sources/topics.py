"""Message topics, backed by Kafka or by a directory of Parquet segments that emulates it."""

import math
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructField, StructType

from hubloom.functions.times import to_timestamp_ntz_utc
from hubloom.schema import BIGINT, INT, TEXT, TIMESTAMP, schema_from_types
from hubloom.sources import files

MESSAGE_SCHEMA = schema_from_types(
    partition_id=INT, msg_offset=BIGINT, sent_ts=TIMESTAMP, msg_key=TEXT, msg_value=TEXT
)

_KAFKA_PREFIX = "kafka://"
_POLL_SECONDS = 0.5


@dataclass(frozen=True)
class Pacing:
    """Settings for consuming a topic in micro-batches.

    Attributes:
        max_messages: the maximum number of messages per batch, across all sources.
        max_wait_seconds: how long to wait before flushing a partial batch.
        state_partitions: the parallelism of stateful operators, fixed when a job first starts;
            defaults to the session's number of shuffle partitions.
    """

    max_messages: int = 1_000
    max_wait_seconds: float = 10
    state_partitions: int | None = None


class Topic(Protocol):
    """Interface for publishing and streaming messages."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish rows of ``msg_key``, ``msg_value`` and ``headers`` (a map of strings)."""

    def stream(self, spark: SparkSession, batch_config: Pacing) -> DataFrame:
        """Stream messages from the earliest offset, with schema :data:`MESSAGE_SCHEMA`."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet segment files of up to ``segment_messages`` messages each.

    Writers record their segment size in the directory, and readers size batches by the largest.
    Batches consist of whole segments, so one oversized segment makes a batch exceed its limit.
    """

    path: str
    segment_messages: int = 1_000

    def publish(self, messages_df: DataFrame) -> None:
        """Publish one topic partition per task, with offsets starting after the topic's maximum."""
        spark = messages_df.sparkSession
        next_offset = 0
        if files.exists(spark, self.path):
            next_offset = self.read(spark).agg(F.max("msg_offset") + 1).first()[0] or 0
        index_in_partition = F.monotonically_increasing_id() % 2**33
        metadata_columns = {
            "partition_id": F.spark_partition_id(),
            "msg_offset": index_in_partition + next_offset,
            "sent_ts": to_timestamp_ntz_utc(F.current_timestamp()),
        }
        self.append(
            messages_df.select("msg_key", "msg_value", "headers").withColumns(
                metadata_columns
            )
        )

    def append(self, messages_df: DataFrame) -> None:
        """Append messages that already have partition IDs, offsets and timestamps."""
        marker_path = f"{self.path}/_segment_sizes/{self.segment_messages}"
        if not files.exists(messages_df.sparkSession, marker_path):
            files.write_text_atomically(messages_df.sparkSession, marker_path, "")
        writer = messages_df.write.option("maxRecordsPerFile", self.segment_messages)
        writer.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages, including their ``headers``, as a batch DataFrame."""
        headers_field = StructField("headers", MapType(TEXT, TEXT))
        return spark.read.schema(StructType([*MESSAGE_SCHEMA, headers_field])).parquet(
            self.path
        )

    def stream(self, spark: SparkSession, batch_config: Pacing) -> DataFrame:
        segment_sizes = map(int, files.list_names(spark, f"{self.path}/_segment_sizes"))
        max_files = max(
            1,
            batch_config.max_messages
            // max(segment_sizes, default=self.segment_messages),
        )
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "maxFilesPerTrigger", max_files
        )
        return reader.parquet(self.path)

    def due_batches(
        self, spark: SparkSession, batch_config: Pacing, seconds: float | None = None
    ) -> Iterator[int]:
        """Poll the topic and yield the pending message count when a batch fills or times out."""
        last_flush = time.monotonic()
        pending_count = 0
        seen_segments = set()
        deadline = math.inf if seconds is None else last_flush + seconds
        while time.monotonic() < deadline:
            if new_segments := set(files.list_names(spark, self.path)) - seen_segments:
                paths = (f"{self.path}/{name}" for name in new_segments)
                pending_count += (
                    spark.read.schema(MESSAGE_SCHEMA).parquet(*paths).count()
                )
                seen_segments |= new_segments
            is_overdue = (
                pending_count
                and time.monotonic() - last_flush >= batch_config.max_wait_seconds
            )
            if pending_count >= batch_config.max_messages or is_overdue:
                yield pending_count
                last_flush, pending_count = time.monotonic(), 0
            else:
                time.sleep(_POLL_SECONDS)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath.

    Attributes:
        options: additional connector options, such as security settings.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages_df: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_kafka_records(messages_df).write.format("kafka").options(**options).save()

    def stream_options(self, batch_config: Pacing, tasks: int) -> dict[str, str]:
        """Return source options that trigger full batches at once and partial ones on timeout.

        Messages are keyed by source, so partitions may be skewed; ``minPartitions`` splits a hot
        partition's offset range across tasks.
        """
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minOffsetsPerTrigger": str(batch_config.max_messages),
            "maxOffsetsPerTrigger": str(batch_config.max_messages),
            "maxTriggerDelay": f"{int(batch_config.max_wait_seconds * 1000)}ms",
            "minPartitions": str(tasks),
            **self.options,
        }

    def stream(self, spark: SparkSession, batch_config: Pacing) -> DataFrame:
        options = self.stream_options(
            batch_config, spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )


def open_topic(address: str) -> Topic:
    """Return the topic for a ``kafka://host:port/name`` URL or a directory path."""
    if address.startswith(_KAFKA_PREFIX):
        servers, _, name = address.removeprefix(_KAFKA_PREFIX).partition("/")
        return KafkaTopic(servers, name)
    return FolderTopic(address)


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema that the Kafka sink expects."""
    return messages_df.selectExpr(
        "binary(msg_key) AS key",
        "binary(msg_value) AS value",
        "CAST(map_entries(headers) AS array<struct<key: string, value: binary>>) AS headers",
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to :data:`MESSAGE_SCHEMA`."""
    return records_df.select(
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        to_timestamp_ntz_utc(F.col("timestamp")).alias("sent_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )
