"""Append-only Parquet tables with one partition directory per run or micro-batch.

::

    <root>/<table>/increment=<id>/part-*.parquet
    <root>/_commits/<id>

An increment becomes visible atomically across all of its tables once its commit file exists. A job
that fails before committing leaves nothing visible, and its retry overwrites the uncommitted
directories. Only one writer at a time is supported.

A long-running writer, such as a stream, periodically checkpoints the commit log with a summary of
the live parts. Later commits go to a new directory, so readers need not list or read older ones::

    <root>/_summaries/<id>
    <root>/_commits/_after-<id>/<later id>
"""

import json
import threading
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from hubloom.schema import INT, schema_from_types
from hubloom.sources import files
from hubloom.sources.buckets import (
    fits_in_buckets,
    is_correctly_bucketed,
    open_bucketed,
    save_bucketed,
)
from hubloom.sources.tables import empty_table

# Optional column holding a row's event date as days since the Unix epoch. Tables that have it can
# be read for selected days without scanning their full history.
EVENT_DAY = "_event_day"

_LOG_SCHEMA = "increment string, table string, rows bigint, label string, counts map<string,bigint>"
_LEAST_ROWS_PER_TASK = 40_000

# zstd level 1 halves hex digests, which the default codec cannot compress. Higher levels do worse.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# Maximum number of keys to broadcast as 64-bit hashes, to filter stored rows without a shuffle.
PROBE_KEYS = 4_000_000


@dataclass(frozen=True)
class Receipt:
    """Commit log entry for a part: the rows that one increment added to one table.

    Attributes:
        days: the distinct event days in the part, if the table has an event day column.
        label: a display name for the table, which need not be path-safe.
        counts: additional metrics recorded by the writer.
        replaces_from: for a compacted part, the earliest increment whose part it replaces.
        level: the compaction level, or 0 if the part has never been compacted.
        buckets: the number of buckets on the table's first column, or 0 if unbucketed.
    """

    increment: str
    table: str
    rows: int
    days: list[int] = field(default_factory=list)
    label: str | None = None
    counts: dict[str, int] = field(default_factory=dict)
    replaces_from: str | None = None
    level: int = 0
    buckets: int = 0

    def has_rows(self, days: Collection[int] | None = None) -> bool:
        """Return whether this part has any rows, considering only ``days`` if given."""
        return self.rows > 0 and (days is None or not set(self.days).isdisjoint(days))

    def to_json(self) -> str:
        """Serialize the receipt as one line of a commit file."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Receipt":
        """Deserialize a receipt produced by :meth:`to_json`."""
        return cls(**json.loads(text))


def to_event_day(event_time: Column) -> Column:
    """Convert a timestamp or date to an :data:`EVENT_DAY` value."""
    return F.unix_date(event_time.cast("date"))


def schema_with_event_day(**types: DataType) -> StructType:
    """Build a Spark schema from the given columns plus :data:`EVENT_DAY`."""
    return schema_from_types(**types, **{EVENT_DAY: INT})


class IncrementStore:
    """Append-only tables that share a commit log. Increment IDs must sort chronologically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._lock = threading.Lock()
        self._summary = ""
        self._increments: list[str] = []
        self._live: list[Receipt] = []

    def location(self, table: str, increment: str) -> str:
        """Return a table's partition directory for an increment."""
        return f"{self.root}/{table}/increment={increment}"

    def _commit_folder(self, summary_id: str) -> str:
        return (
            f"{self.root}/_commits/_after-{summary_id}"
            if summary_id
            else f"{self.root}/_commits"
        )

    def _commit_file(self, increment: str) -> str:
        return f"{self._commit_folder(self._summary)}/{increment}"

    def _summaries(self) -> list[str]:
        return files.list_names(self.spark, f"{self.root}/_summaries")

    def _refresh(self) -> None:
        """Load the latest summary if it has changed, then any commits not yet cached."""
        if (summary_id := max(self._summaries(), default="")) != self._summary:
            self._summary, self._increments, self._live = summary_id, [], []
            self._note(
                summary_id, self._receipts_in(f"{self.root}/_summaries/{summary_id}")
            )
        for increment in files.list_names(
            self.spark, self._commit_folder(self._summary)
        ):
            if not self._increments or increment > self._increments[-1]:
                self._note(increment, self._receipts_in(self._commit_file(increment)))

    def _receipts_in(self, path: str) -> list[Receipt]:
        return [
            Receipt.from_json(line)
            for line in files.read_text(self.spark, path).splitlines()
        ]

    def _note(self, increment: str, receipts: Iterable[Receipt]) -> None:
        self._increments.append(increment)
        for part in receipts:
            if first_replaced := part.replaces_from:
                self._live = [
                    old
                    for old in self._live
                    if old.table != part.table or old.increment < first_replaced
                ]
            self._live.append(part)

    def increments(self) -> list[str]:
        """Return the committed increments from the latest summary onward, oldest first."""
        with self._lock:
            self._refresh()
            return list(self._increments)

    def is_committed(self, increment: str) -> bool:
        """Return whether an increment is committed, and therefore visible and immutable."""
        return increment <= self._summary or files.exists(
            self.spark, self._commit_file(increment)
        )

    def receipts(self) -> list[Receipt]:
        """Return the receipts of all committed parts not replaced by compaction, oldest first."""
        with self._lock:
            self._refresh()
            return self.known_receipts()

    def known_receipts(self) -> list[Receipt]:
        """Return cached :meth:`receipts`, including this instance's commits, without any I/O."""
        return list(self._live)

    def log(self) -> DataFrame:
        """Return the full commit history as a DataFrame of receipts."""
        folders = map(self._commit_folder, ["", *self._summaries()])
        non_empty_folders = [
            folder for folder in folders if files.list_names(self.spark, folder)
        ]
        return self.spark.read.schema(_LOG_SCHEMA).json(
            [f"{folder}/[^_.]*" for folder in non_empty_folders]
        )

    def create(self, table: str, schema: StructType) -> None:
        """Initialize a table with an empty, schema-only file, unless its directory exists."""
        if not files.exists(self.spark, f"{self.root}/{table}"):
            empty_table(self.spark, schema).write.parquet(self.location(table, "none"))

    def write(
        self, table: str, increment: str, rows: DataFrame, buckets: int = 0
    ) -> Receipt:
        """Write a table's part of an increment. It is not visible until :meth:`commit`.

        Each file is sorted by event day, so reads that filter on day can skip Parquet pages.
        Partitioning by day would create a small file per task for every day with late data.
        """
        if self.is_committed(increment):
            raise ValueError(f"increment {increment} is committed and cannot change")
        metrics = [F.expr("count(*) AS rows")]
        if EVENT_DAY in rows.columns:
            metrics.append(F.expr(f"sort_array(collect_set({EVENT_DAY})) AS days"))
            rows = rows if buckets else rows.sortWithinPartitions(EVENT_DAY)
        observation = Observation()
        writer = rows.observe(observation, *metrics).write
        self._save(writer, self.location(table, increment), rows.columns, buckets)
        return Receipt(increment, table, **observation.get, buckets=buckets)

    def write_many(self, table: str, rows: DataFrame, buckets: int = 0) -> str:
        """Bulk-load a table in a new store, partitioned by ``increment``, and return its path."""
        if self.increments():
            raise ValueError(
                f"{self.root} has committed increments, which cannot change"
            )
        folder = f"{self.root}/{table}"
        writer = rows.write.partitionBy("increment").option(
            "partitionOverwriteMode", "static"
        )
        self._save(writer, folder, rows.columns, buckets)
        return folder

    def _save(
        self, writer: DataFrameWriter, path: str, columns: list[str], buckets: int
    ) -> None:
        writer = writer.mode("overwrite").options(**_COMPRESSION)
        if buckets:
            writer = writer.sortBy(EVENT_DAY) if EVENT_DAY in columns else writer
            save_bucketed(self.spark, writer, path, columns[0], buckets)
        else:
            writer.parquet(path)

    def commit(self, increment: str, receipts: Iterable[Receipt]) -> None:
        """Atomically make the written parts of an increment visible."""
        receipts = list(receipts)
        with self._lock:
            self._refresh()
            files.write_text_atomically(
                self.spark, self._commit_file(increment), _to_json_lines(receipts)
            )
            self._note(increment, receipts)

    def merge(
        self,
        table: str,
        min_parts: int,
        read_parts: Callable[[list[Receipt]], DataFrame],
    ) -> list[Receipt]:
        """Compact a table's latest parts into one and return its receipt, if there are enough.

        Compaction is tiered: compacted parts are themselves compacted into the next level. The
        number of parts and of rewrites per row therefore grows logarithmically. No files are
        deleted, and the new part is visible only once it is included in a summary.

        Args:
            min_parts: the number of parts at one level that triggers compaction.
            read_parts: returns the rows to retain from the given parts.
        """
        parts = [part for part in self._live if part.table == table]
        parts_per_level, level = Counter(part.level for part in parts), 0
        while parts_per_level[level] + (level > 0) >= min_parts:
            level += 1
        if not level:
            return []
        parts_to_compact = [part for part in parts if part.level < level]
        receipt = self.write(
            table, f"{self._increments[-1]}.merged", read_parts(parts_to_compact)
        )
        return [
            replace(receipt, replaces_from=parts_to_compact[0].increment, level=level)
        ]

    def summarise(self, receipts: Iterable[Receipt]) -> None:
        """Checkpoint the log as ``receipts``. Only :meth:`log` reads earlier commits afterwards."""
        path = f"{self.root}/_summaries/{self.increments()[-1]}"
        files.write_text_atomically(self.spark, path, _to_json_lines(receipts))
        self.receipts()

    def read(
        self,
        table: str,
        schema: StructType,
        *,
        receipts: Iterable[Receipt] | None = None,
        days: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a table, using the receipts' row counts to coalesce small files into fewer tasks.

        Args:
            receipts: the parts to read; defaults to all committed parts.
            days: keep only rows with these event days, skipping increments that have none.
        """
        parts = _filter_receipts(
            table, self.receipts() if receipts is None else receipts, days
        )
        if not parts:
            return empty_table(self.spark, schema)
        paths = (self.location(table, part.increment) for part in parts)
        df = self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        if days is not None:
            df = df.filter(_day_filter_sql(days))
        return df.coalesce(
            ceil(sum(part.rows for part in parts) / _LEAST_ROWS_PER_TASK)
        )

    def read_buckets(
        self,
        table: str,
        schema: StructType,
        *,
        receipts: Iterable[Receipt],
        days: Collection[int] | None = None,
        verify: bool = False,
    ) -> DataFrame | None:
        """Like :meth:`read`, but bucketed so joins and grouping on the first column need no shuffle.

        Args:
            verify: first check each key's bucket, in case files were modified after the write.

        Returns:
            None unless all parts have the same valid bucketing and fit the bucket size limit.
        """
        parts = _filter_receipts(table, receipts, days)
        if len({part.buckets for part in parts}) != 1:
            return None
        if not fits_in_buckets(
            buckets := parts[0].buckets, sum(part.rows for part in parts)
        ):
            return None
        folders = [f"increment={part.increment}" for part in parts]
        df = open_bucketed(self.spark, f"{self.root}/{table}", folders, schema, buckets)
        if df is None or (verify and not is_correctly_bucketed(df, buckets)):
            return None
        return df if days is None else df.filter(_day_filter_sql(days))

    def read_matching(
        self,
        table: str,
        schema: StructType,
        keys_df: DataFrame,
        max_key_count: int,
        *,
        receipts: Iterable[Receipt],
        days: Collection[int] | None = None,
    ) -> DataFrame:
        """Return a superset of the table's rows that match ``keys_df`` on all of its columns.

        A few late-arriving keys can span the entire history. The days with the fewest keys, up to
        :data:`PROBE_KEYS` keys in total, are therefore filtered with a broadcast semi-join, so their
        stored rows are scanned but never shuffled. The remaining days are returned in full.

        Args:
            keys_df: a subset of the table's columns, including :data:`EVENT_DAY` if ``days`` is set.
            max_key_count: an upper bound on the row count of ``keys_df``.
            days: the event days in ``keys_df``.
        """
        parts = _filter_receipts(table, receipts, days)
        read_parts = partial(self.read, table, schema, receipts=parts)
        if sum(part.rows for part in parts) <= max_key_count:
            return read_parts(days=days)
        if days is None:
            return (
                _semi_join_by_key_hash(read_parts(), keys_df)
                if max_key_count <= PROBE_KEYS
                else read_parts()
            )
        sparse_days = common_days = {
            day for part in parts for day in part.days
        }.intersection(days)
        if max_key_count > PROBE_KEYS:
            day_counts = (
                keys_df.filter(_day_filter_sql(common_days))
                .groupBy(EVENT_DAY)
                .count()
                .sort("count")
                .collect()
            )
            running_totals = accumulate(count for _, count in day_counts)
            sparse_days = {
                day
                for (day, _), total in zip(day_counts, running_totals)
                if total <= PROBE_KEYS
            }
        return read_parts(days=common_days - sparse_days).union(
            _semi_join_by_key_hash(
                read_parts(days=sparse_days),
                keys_df.filter(_day_filter_sql(sparse_days)),
            )
        )


def _to_json_lines(receipts: Iterable[Receipt]) -> str:
    return "".join(f"{receipt.to_json()}\n" for receipt in receipts)


def _filter_receipts(
    table: str, receipts: Iterable[Receipt], days: Collection[int] | None
) -> list[Receipt]:
    return [
        receipt
        for receipt in receipts
        if receipt.table == table and receipt.has_rows(days)
    ]


def _day_filter_sql(days: Collection[int]) -> str:
    return f"{EVENT_DAY} IN ({', '.join(map(str, sorted(days)))})" if days else "false"


def _semi_join_by_key_hash(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    cast_keys = (
        F.col(name).cast(rows.schema[name].dataType) for name in keys_df.columns
    )
    key_hashes_df = F.broadcast(keys_df.select(F.xxhash64(*cast_keys).alias("_probe")))
    return rows.join(
        key_hashes_df, F.xxhash64(*keys_df.columns) == F.col("_probe"), "left_semi"
    )
