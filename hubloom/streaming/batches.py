"""Streaming output tables, written one micro-batch at a time."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from hubloom.operators.rows import conform_to_schema
from hubloom.operators.versions import get_latest_versions
from hubloom.schema import BIGINT
from hubloom.sources.increments import IncrementStore, Receipt


def increment_name(number: int) -> str:
    """Zero-pad a batch or flush number so that the names sort in numeric order."""
    return f"{number:012d}"


@dataclass(frozen=True)
class BatchTable:
    """A table that micro-batches append to.

    If ``key`` is set, writes are upserts: a row supersedes earlier rows with the same key.
    """

    name: str
    columns: StructType
    key: Sequence[str] = ()

    def read(
        self,
        store: IncrementStore,
        *,
        receipts: list[Receipt] | None = None,
        days: Collection[int] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table's current rows.

        Args:
            receipts: the batches to read; defaults to all committed batches.
            days: keep only rows from these event days.
            matching: semi-join against this DataFrame, using all its columns as the join key.
        """
        schema = StructType([*self.columns, StructField("batch_id", BIGINT)])
        df = store.read(self.name, schema, receipts=receipts, days=days)
        if matching is not None:
            df = df.join(matching.distinct(), matching.columns, "left_semi")
        if self.key:
            df = get_latest_versions(df, self.key, "batch_id")
        return df.select(*self.columns.names)


class BatchTransaction:
    """The writes of one micro-batch, committed atomically."""

    def __init__(self, store: IncrementStore, batch_id: int):
        self.store = store
        self.id = batch_id
        self.increment = increment_name(batch_id)
        self.receipts: list[Receipt] = []
        self._committed = store.known_receipts()
        self._tables: list[BatchTable] = []

    def add(self, table: BatchTable, df: DataFrame) -> tuple[DataFrame, list[int]]:
        """Write rows to a table and return the stored rows and their event days."""
        receipt = self.store.write(table.name, self.increment, self._stamped(table, df))
        self.receipts.append(receipt)
        self._tables.append(table)
        return (
            self.store.read(table.name, table.columns, receipts=[receipt]),
            receipt.days,
        )

    def read(
        self,
        table: BatchTable,
        *,
        days: Collection[int] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, including this batch's uncommitted writes; see :meth:`BatchTable.read`."""
        receipts = self._committed + self.receipts
        return table.read(self.store, receipts=receipts, days=days, matching=matching)

    def read_among(
        self,
        table: BatchTable,
        keys_df: DataFrame,
        key_count: int,
        days: Collection[int],
    ) -> DataFrame:
        """Look up committed rows of an unkeyed table; see :meth:`IncrementStore.read_matching`."""
        return self.store.read_matching(
            table.name,
            table.columns,
            keys_df,
            key_count,
            receipts=self._committed,
            days=days,
        )

    def days_since(self, table: BatchTable, first_day: int) -> set[int]:
        """Return the table's event days on or after ``first_day``, including this batch's."""
        parts = (
            part for part in self._committed + self.receipts if part.table == table.name
        )
        return {day for receipt in parts for day in receipt.days if day >= first_day}

    def commit(self) -> None:
        """Make the batch's writes visible."""
        self.store.commit(self.increment, self.receipts)

    def merge_small_parts(self, min_parts: int) -> list[Receipt]:
        """Compact the tables that this batch wrote to; see :meth:`IncrementStore.merge`."""

        def compact_table(table: BatchTable) -> list[Receipt]:
            def read_current_rows(parts: list[Receipt]) -> DataFrame:
                return self._stamped(table, table.read(self.store, receipts=parts))

            return self.store.merge(table.name, min_parts, read_current_rows)

        return [receipt for table in self._tables for receipt in compact_table(table)]

    def _stamped(self, table: BatchTable, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, table.columns, f"{self.id}L AS batch_id")
