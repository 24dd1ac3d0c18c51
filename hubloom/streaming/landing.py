"""Landing of a multi-source topic as Parquet, partitioned by source with a schema per source.

::

    <root>/landed_source=<source>/flush_no=<number>/part-*.parquet

Every payload field becomes a string column with its exact name. A message's source, partition,
offset, timestamp and flush number go into the ``_source`` struct, whose name is reserved.
The struct also has an overflow map for fields that cannot be columns, so any JSON object is stored
losslessly. It holds fields whose names collide with the struct or a partition column, and fields
from producers that use data values as field names.
"""

import hashlib
import logging
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import replace
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from hubloom.operators.timeline import with_row_number
from hubloom.runtime import background_jobs
from hubloom.schema import BIGINT, INT, TEXT, TIMESTAMP, schema_from_types
from hubloom.sources.increments import IncrementStore, Receipt
from hubloom.sources.topics import MESSAGE_SCHEMA
from hubloom.streaming.batches import BatchTransaction, BatchTable, increment_name
from hubloom.streaming.jobs import IncrementalJob
from hubloom.streaming.messages import SOURCE_FIELD, decode, field_text

logger = logging.getLogger(__name__)

ORIGIN_SCHEMA = schema_from_types(
    source=TEXT,
    partition_id=INT,
    msg_offset=BIGINT,
    sent_ts=TIMESTAMP,
    flush=BIGINT,
    more_fields=MapType(TEXT, TEXT),
)
QUARANTINE = BatchTable("_quarantine", MESSAGE_SCHEMA)

# Partition columns of the landed and compacted files. Payload columns cannot use these names.
SOURCE_LEVEL = "landed_source"
FLUSH_LEVEL = "flush_no"
DATE_LEVEL = "sent_on"

# Field names may differ only by case.
EXACT_NAMES = {"spark.sql.caseSensitive": "true"}

# Maximum columns per file. Less frequent fields, and fields that only occur in messages exceeding
# this limit, go into the overflow map.
WIDEST_FILE = 1_000

_ROWS_PER_FILE = 100_000
_FILES_PER_TASK = 25
_LONGEST_FOLDER_NAME = 120

# Lets a `write_folders` task keep all its files open instead of sorting its rows by partition.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": str(_FILES_PER_TASK + 2)}


class LandingError(ValueError):
    """A strict job has met a message that is no JSON object, and stops before its batch."""


def folder_of(source: str) -> str:
    """Return a unique, path-safe directory name for a source."""
    sanitized = re.sub(r"[^\w.-]", "_", source, flags=re.ASCII)[:_LONGEST_FOLDER_NAME]
    return (
        sanitized
        if sanitized == source
        else f"{sanitized}~{hashlib.sha256(source.encode()).hexdigest()}"
    )


def open_compacted_store(landing_store: IncrementStore) -> IncrementStore:
    """Open a landing zone's store of compactions, each named after the last flush it covers."""
    return IncrementStore(landing_store.spark, f"{landing_store.root}/_merged")


def filter_flush_receipts(receipts: Iterable[Receipt]) -> list[Receipt]:
    """Return the receipts that describe one source's part of a flush.

    In these receipts, ``increment`` is the flush, ``label`` is the source, ``table`` is the
    source's directory, and ``counts`` holds the number of messages that have each column.
    """
    return [receipt for receipt in receipts if receipt.label is not None]


def next_flush(receipts: Iterable[Receipt]) -> int:
    """Return the next flush number."""
    return max(
        (int(flush.increment) + 1 for flush in filter_flush_receipts(receipts)),
        default=0,
    )


def group_by_columns(parts: Iterable[Receipt]) -> dict[tuple[str, ...], list[Receipt]]:
    """Group landed or compacted parts by their columns, so each group needs only one Spark job."""
    groups = defaultdict(list)
    for part in parts:
        groups[tuple(sorted(part.counts))].append(part)
    return groups


class LandingJob(IncrementalJob):
    """Writes each batch in size-limited flushes, picking up new sources and fields automatically.

    Messages that are not JSON objects are quarantined, or fail the job if ``strict`` is set.
    """

    settings = EXACT_NAMES

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        progress: str | None = None,
        *,
        strict: bool = False,
    ):
        super().__init__(spark, root, progress)
        self.strict = strict

    def prepare(self, messages: DataFrame) -> DataFrame:
        value_if_invalid = F.when(F.isnull("source"), F.col("msg_value"))
        return decode(messages).withColumn("msg_value", value_if_invalid)

    def apply(self, rows: DataFrame, batch: BatchTransaction) -> None:
        rows.persist()
        try:
            total_count, valid_count = rows.agg(F.count("*"), F.count("source")).first()
            if self.strict and valid_count < total_count:
                raise LandingError(
                    f"batch {batch.id} has messages that are no JSON object"
                )
            with background_jobs(self.spark) as submit:
                if valid_count < total_count:
                    submit(
                        batch.add,
                        QUARANTINE,
                        rows.filter("source IS NULL").hint("rebalance"),
                    )
                valid_df = self._with_flush(
                    rows.filter("source IS NOT NULL"), valid_count
                )
                parts = _compute_folder_stats(valid_df)
                for columns, group_parts in group_by_columns(parts).items():
                    submit(
                        _write_flush_parts,
                        valid_df,
                        columns,
                        group_parts,
                        self.store.root,
                    )
        finally:
            rows.unpersist()
        batch.receipts += parts
        self._log(parts)

    def result(self) -> DataFrame:
        """Return the ``messages`` count and ``running_total`` per ``source`` and ``flush``."""
        flush_log = self.store.log().filter("label IS NOT NULL")
        return flush_log.selectExpr(
            "label AS source",
            "bigint(increment) AS flush",
            "rows AS messages",
            "sum(rows) OVER (PARTITION BY label ORDER BY increment) AS running_total",
        )

    def summary(self) -> list[Receipt]:
        """Return the receipts to retain, rolling up compacted flushes into a total per source."""
        last_compacted_flush = max(
            open_compacted_store(self.store).increments(), default=""
        )
        totals: dict[str, Receipt] = {}
        active_parts = []
        for part in self.store.known_receipts():
            if part.label is None or part.increment > last_compacted_flush:
                active_parts.append(part)
            else:
                previous_total = totals[part.label].rows if part.label in totals else 0
                totals[part.label] = replace(
                    part, rows=previous_total + part.rows, counts={}
                )
        return [*totals.values(), *active_parts]

    def _with_flush(self, objects: DataFrame, count: int) -> DataFrame:
        """Assign flush numbers by topic partition and offset, so that replays are deterministic."""
        first_flush = next_flush(self.store.known_receipts())
        max_messages = self.pacing.max_messages
        if count <= max_messages:
            return objects.withColumn("flush", F.lit(first_flush).cast(BIGINT))
        offset_bucket = F.struct("partition_id", F.shiftright("msg_offset", 16))
        numbered_df = with_row_number(
            objects, [], ["partition_id", "msg_offset"], "n", slices=offset_bucket
        )
        return numbered_df.withColumn(
            "flush", F.expr(f"{first_flush} + (n - 1) div {max_messages}")
        )

    def _log(self, parts: list[Receipt]) -> None:
        totals: Counter[str] = Counter()
        for part in filter_flush_receipts(self.store.known_receipts()):
            totals[part.label] += part.rows
        for part in parts:
            totals[part.label] += part.rows
            log_args = (int(part.increment), part.label, part.rows, totals[part.label])
            logger.info("flush %d: %s got %d rows, %d so far", *log_args)


def _compute_folder_stats(objects: DataFrame) -> list[Receipt]:
    """Compute the row count and columns of each output partition.

    ``SOURCE_FIELD`` is counted once for every message, so its count is the row count.
    """
    name = F.col("name")
    is_reserved = name.rlike(
        rf"(?i)^({SOURCE_FIELD}|{SOURCE_LEVEL}|{FLUSH_LEVEL}|{DATE_LEVEL})\z"
    )
    field_names = F.when(
        F.size("fields") <= WIDEST_FILE, F.map_keys("fields")
    ).otherwise(F.array())
    frequency_window = Window.partitionBy("flush", "source").orderBy(
        ~is_reserved, F.desc("count"), name
    )
    partition_stats = (
        objects.withColumn(
            "name", F.explode(F.array_union(field_names, F.lit([SOURCE_FIELD])))
        )
        .groupBy("flush", "source", name)
        .count()
        .filter(~is_reserved | (name == SOURCE_FIELD))
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= WIDEST_FILE + 1)
        .groupBy("flush", "source")
        .agg(F.map_from_entries(F.collect_list(F.struct("name", "count"))))
    )
    return [
        Receipt(
            increment_name(flush),
            folder_of(source),
            counts.pop(SOURCE_FIELD),
            [],
            source,
            counts,
        )
        for flush, source, counts in sorted(partition_stats.collect())
    ]


def _write_flush_parts(
    objects: DataFrame, columns: Sequence[str], parts: list[Receipt], root: str
) -> None:
    partitions = [
        {
            "source": part.label,
            "flush": int(part.increment),
            "subfolder": part.increment,
            "rows": part.rows,
            "files": ceil(part.rows / _ROWS_PER_FILE),
        }
        for part in parts
    ]
    write_folders(
        objects, pa.Table.from_pylist(partitions), "flush", columns, root, FLUSH_LEVEL
    )


def write_folders(
    messages: DataFrame,
    partitions: pa.Table,
    key_col: str,
    columns: Sequence[str],
    root: str,
    level: str,
) -> None:
    """Write decoded messages to partitions that share a schema, in a single Spark job.

    A retry overwrites exactly the partitions that it wrote before. Files are assigned to tasks
    in order, so that small files share a task and two large files never do.

    Args:
        partitions: one row per ``source`` and value of the messages' ``key_col`` column, with the
            ``subfolder`` name, the number of ``rows`` and the number of ``files`` to write.
        level: the name of the second-level partition column.
    """
    write_plan = partitions.append_column(
        "folder", [list(map(folder_of, partitions["source"].to_pylist()))]
    )
    row_counts, file_counts = (
        partitions[name].to_pylist() for name in ("rows", "files")
    )
    file_overhead = _ROWS_PER_FILE // _FILES_PER_TASK
    file_loads = [
        min(ceil(rows / files) + file_overhead, _ROWS_PER_FILE)
        for rows, files in zip(row_counts, file_counts)
    ]
    *load_offsets, total_load = accumulate(
        (load * files for load, files in zip(file_loads, file_counts)), initial=0
    )
    write_plan = write_plan.append_column("file_load", [file_loads]).append_column(
        "load_before", [load_offsets]
    )
    file_load_offset = F.expr(
        "load_before + file_load * pmod(xxhash64(msg_offset), files)"
    )
    task_id = F.floor(file_load_offset / _ROWS_PER_FILE).cast(INT)
    overflow_fields = F.map_filter(
        "fields", lambda name, _: ~name.isin(SOURCE_FIELD, *columns)
    )
    (
        messages.join(
            F.broadcast(messages.sparkSession.createDataFrame(write_plan)),
            ["source", key_col],
        )
        .withColumn("more_fields", overflow_fields)
        .repartitionById(ceil(total_load / _ROWS_PER_FILE), task_id)
        .select(
            "folder",
            "subfolder",
            F.struct(*ORIGIN_SCHEMA.names),
            *map(field_text, columns),
        )
        .toDF(SOURCE_LEVEL, level, SOURCE_FIELD, *columns)
        .write.partitionBy(SOURCE_LEVEL, level)
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(root)
    )
