"""Read the landing zone, covering both uncompacted flushes and compacted daily partitions."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hubloom.operators.rows import union_all
from hubloom.runtime import materialize, clone_session
from hubloom.schema import TEXT
from hubloom.sources import files
from hubloom.sources.increments import IncrementStore, Receipt
from hubloom.sources.tables import empty_table
from hubloom.streaming import landing
from hubloom.streaming.landing import FLUSH_LEVEL, ORIGIN_SCHEMA, SOURCE_LEVEL
from hubloom.streaming.messages import SOURCE_FIELD


class LandingZone:
    """Reader for the output of a :class:`LandingJob`.

    Each partition of the zone is one folder. Its receipt is labelled with the source name and
    holds a count for each column.

    Attributes:
        landed: the store of flushes, with one partition per source in each flush.
        merged: the store of compacted data, with one partition per source and date. A receipt's
            ``table`` is the partition's relative path.
        exact: a session with case-sensitive column names.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.landed = IncrementStore(spark, root)
        self.merged = landing.open_compacted_store(self.landed)
        self.exact = clone_session(spark, landing.EXACT_NAMES)

    def columns(self) -> dict[str, list[str]]:
        """Return each source's payload columns, as the union over all its files."""
        columns_by_source = defaultdict(set)
        for receipt in self._live_parts():
            columns_by_source[receipt.label].update(receipt.counts)
        return {
            source: sorted(names) for source, names in sorted(columns_by_source.items())
        }

    def next_flush(self) -> int:
        """Return the sequence number of the next flush."""
        return landing.next_flush(self.landed.receipts())

    def read(
        self,
        source: str,
        columns: Sequence[str] | None = None,
        flushes: range | None = None,
    ) -> DataFrame:
        """Read a source's rows: ``_source`` and the payload ``columns`` (all by default).

        Fields missing from a message are null. The result is bound to the :attr:`exact` session.

        Args:
            flushes: the flushes to read. Defaults to all. Folders of earlier flushes are pruned.
        """
        names = self.columns().get(source, []) if columns is None else columns
        first_flush = 0 if flushes is None else flushes.start
        receipts = (
            r
            for r in self._live_parts()
            if r.label == source and int(r.increment) >= first_flush
        )
        df = fill_payload_from_extra_fields(self.scan(self.exact, receipts, names))
        if flushes is None:
            return df
        return df.filter(
            F.col(SOURCE_FIELD)["flush"].between(first_flush, flushes.stop - 1)
        )

    def origins(self) -> DataFrame:
        """Return the source, partition, offset, send time and flush of every landed message."""
        origins = self.scan(self.spark, self._live_parts(), []).select(
            f"{SOURCE_FIELD}.*"
        )
        return origins.drop("more_fields")

    def field_values(self) -> DataFrame:
        """Return all non-null landed values, one row per message and field."""
        return self.reshaped(self._live_parts(), _unpivot_fields)

    def quarantined(self) -> DataFrame:
        """The messages that were no JSON object."""
        return landing.QUARANTINE.read(self.landed)

    def unmerged_flushes(self) -> list[Receipt]:
        """Return the per-source receipts of the flushes written since the last compaction."""
        last_compacted = max(self.merged.increments(), default="")
        flushes = landing.filter_flush_receipts(self.landed.receipts())
        return [receipt for receipt in flushes if receipt.increment > last_compacted]

    def merged_days(self) -> dict[tuple[str, int], Receipt]:
        """Return the receipt of the latest compacted partition for each source and day."""
        return {
            (receipt.label, receipt.days[0]): receipt
            for receipt in self.merged.receipts()
        }

    def retired_folders(self) -> list[str]:
        """Return the folders that compaction has superseded and readers no longer need."""
        compacted = self.merged.receipts()
        latest = self.merged_days()
        folders = {
            self._folder(r) for r in compacted if latest[r.label, r.days[0]] != r
        }
        cutoff = f"{FLUSH_LEVEL}={max(self.merged.increments(), default='')}"
        for source in {r.label for r in compacted}:
            source_dir = (
                f"{self.landed.root}/{SOURCE_LEVEL}={landing.folder_of(source)}"
            )
            flushes = files.list_names(self.spark, source_dir)
            folders.update(
                f"{source_dir}/{flush}" for flush in flushes if flush <= cutoff
            )
        return sorted(folders)

    def scan(
        self, spark: SparkSession, receipts: Iterable[Receipt], names: Sequence[str]
    ) -> DataFrame:
        """Read ``_source`` and the named payload columns from the given partitions, as stored."""
        payload_fields = (StructField(name, TEXT) for name in names)
        schema = StructType([StructField(SOURCE_FIELD, ORIGIN_SCHEMA), *payload_fields])
        if folders := list(map(self._folder, receipts)):
            return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)
        return empty_table(spark, schema)

    def reshaped(
        self, receipts: Iterable[Receipt], transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Transform partitions to a common schema and union them in the caller's session.

        Uses one scan per distinct set of columns. The caller's session may be unable to read column
        names that differ only in case, so partitions with such names are transformed in the
        case-sensitive session and materialized as a table.
        """
        dfs = [transform(self.scan(self.spark, [], []))]
        for names, group in landing.group_by_columns(receipts).items():
            if _has_case_insensitive_duplicates(names):
                df = transform(self.scan(self.exact, group, names))
                dfs.append(materialize(df, "landed", self.spark))
            else:
                dfs.append(transform(self.scan(self.spark, group, names)))
        return union_all(dfs)

    def _live_parts(self) -> list[Receipt]:
        return [*self.merged_days().values(), *self.unmerged_flushes()]

    def _folder(self, receipt: Receipt) -> str:
        if receipt.days:
            return f"{self.merged.root}/{receipt.table}"
        return f"{self.landed.root}/{SOURCE_LEVEL}={receipt.table}/{FLUSH_LEVEL}={receipt.increment}"


def fill_payload_from_extra_fields(landed: DataFrame) -> DataFrame:
    """Coalesce each payload column with ``more_fields``, for files that store it only there."""
    names = landed.columns[1:]
    aliases = [f"_{index}" for index in range(len(names))]
    fallbacks = (F.try_element_at("origin.more_fields", F.lit(name)) for name in names)
    filled = landed.toDF("origin", *aliases).select(
        "origin", *map(F.coalesce, aliases, fallbacks)
    )
    return filled.toDF(*landed.columns)


def as_entries(landed: DataFrame) -> DataFrame:
    """Return the origin columns and all non-null payload values as key-value ``entries``."""
    names = F.lit(landed.columns[1:]).cast("array<string>")
    aliases = [f"_{index}" for index in range(len(landed.columns) - 1)]
    column_entries = F.arrays_zip(names, F.array(*aliases).cast("array<string>"))
    entries = F.concat(
        column_entries.cast("array<struct<key: string, value: string>>"),
        F.map_entries("origin.more_fields"),
    )
    non_null_entries = F.filter(
        entries, lambda entry: entry["value"].isNotNull()
    ).alias("entries")
    return (
        landed.toDF("origin", *aliases)
        .select("origin.*", non_null_entries)
        .drop("more_fields")
    )


def _has_case_insensitive_duplicates(names: Sequence[str]) -> bool:
    return len({name.lower() for name in names}) < len(names)


def _unpivot_fields(landed: DataFrame) -> DataFrame:
    exploded = as_entries(landed).selectExpr(
        "*", "inline(entries) AS (field_name, field_value)"
    )
    return exploded.select(
        "partition_id", "msg_offset", "field_name", "source", "field_value"
    )
