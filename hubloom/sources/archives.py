"""Read archived deliveries and topics from Parquet and replay them as files and streams."""

from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubloom.operators.timeline import with_row_number
from hubloom.runtime import new_scratch_path
from hubloom.schema import BIGINT, TEXT, schema_from_types
from hubloom.sources.deliveries import FILE_KEY
from hubloom.sources.tables import read_table
from hubloom.sources.topics import MESSAGE_SCHEMA, FolderTopic, Pacing

# Load timestamp assigned to archived deliveries and topics.
DELIVERY_TIME = datetime(2025, 10, 3, 3)

_LINE_SCHEMA = schema_from_types(
    folder_id=BIGINT, file_name=TEXT, line_no=BIGINT, line_text=TEXT
)

# Target minimum and maximum number of messages per task in a replayed micro-batch.
_MIN_SEGMENT_MESSAGES = 5_000
_MAX_SEGMENT_MESSAGES = 1_000_000
_SEGMENT_HEADROOM = 1.25


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``feed_lines`` with columns ``folder``, ``file_name``, ``line_no`` and ``line_text``."""
    return read_table(spark, data_dir, "feed_lines", _LINE_SCHEMA).selectExpr(
        "string(folder_id) AS folder", "file_name", "line_no", "line_text"
    )


def unpack_lines(lines: DataFrame) -> str:
    """Write archived lines to text files in scratch storage and return the root directory.

    Range partitioning splits a large file into part files whose names preserve line order.
    """
    root = new_scratch_path(lines.sparkSession, "delivery")
    sort_cols = [*FILE_KEY, "line_no"]
    sorted_lines = lines.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sorted_lines.drop("line_no").write.partitionBy(*FILE_KEY).text(root)
    return root


def with_archived_line_numbers(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Map ``line_no`` from its position in the unpacked file to the archived line number.

    The two differ only for files whose archived line numbers have gaps or do not start at 1.
    """
    irregular_files = (
        lines.groupBy(*FILE_KEY)
        .agg(F.expr("min(line_no) != 1 OR max(line_no) != count(*) AS irregular"))
        .filter("irregular")
    )
    if irregular_files.isEmpty():
        return df
    line_mapping = with_row_number(
        lines.selectExpr(*FILE_KEY, "line_no AS archived_no"),
        FILE_KEY,
        ["archived_no"],
        "line_no",
        slices=F.shiftright("archived_no", 20),
    )
    renumbered = df.join(line_mapping, ["line_no", *FILE_KEY]).drop("line_no")
    return renumbered.withColumnRenamed("archived_no", "line_no")


def read_archived_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``topic_messages`` table."""
    return read_table(spark, data_dir, "topic_messages", MESSAGE_SCHEMA)


def build_replay_topic(
    messages: DataFrame, num_batches: int
) -> tuple[FolderTopic, Pacing]:
    """Write archived messages to a topic that replays in about ``num_batches`` micro-batches.

    Each batch is limited to one wave of tasks, so a large archive needs more batches. Partitions,
    offsets and timestamps are preserved. Messages arrive roughly in offset order, but ordering
    is not guaranteed.
    """
    spark = messages.sparkSession
    num_messages = max(messages.count(), 1)
    num_tasks = min(
        ceil(num_messages / num_batches / _MIN_SEGMENT_MESSAGES),
        spark.sparkContext.defaultParallelism,
    )
    num_segments = max(
        num_tasks * num_batches, ceil(num_messages / _MAX_SEGMENT_MESSAGES)
    )
    segment_size = ceil(num_messages / num_segments * _SEGMENT_HEADROOM)
    topic = FolderTopic(new_scratch_path(spark, "topic"), segment_size)
    topic.append(
        messages.repartitionByRange(num_segments, "msg_offset", "partition_id")
    )
    return topic, Pacing(
        max_messages=segment_size * num_tasks, state_partitions=num_tasks
    )
