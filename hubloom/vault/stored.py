"""A vault stored as append-only Parquet.

Stored rows are never updated. A version ends when the next one starts, so ``load_end_dts`` is
derived at read time, and a single insert both closes the previous version and opens the next.
"""

import logging
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubloom.functions.times import to_naive_utc, instant
from hubloom.operators.constraints import ForeignKeyRelationship
from hubloom.runtime import run_in_parallel
from hubloom.sources.increments import EVENT_DAY, IncrementStore, Receipt
from hubloom.sources.loads import LoadCoverage, filter_by_coverage, build_load_calendar
from hubloom.vault.backfill import write_raw_tables
from hubloom.vault.layout import (
    format_increment_id,
    stored_schema,
    choose_bucket_counts,
)
from hubloom.vault.model import VaultModel, hash_column_name
from hubloom.vault.reader import VaultReader
from hubloom.vault.run import Run, RunOrderError

logger = logging.getLogger(__name__)


class VaultSnapshot(VaultReader):
    """A point-in-time view of the stored tables at ``as_of``, or their current state by default.

    A table that has not been written yet is read as an empty DataFrame with its declared schema.
    """

    def __init__(
        self, store: IncrementStore, model: VaultModel, as_of: datetime = datetime.max
    ):
        super().__init__(store.spark, model)
        self._store = store
        self._last = format_increment_id(as_of)

    def receipts(self) -> list[Receipt]:
        """Return the write metadata for each run and table in the snapshot, oldest first."""
        return [
            receipt
            for receipt in self._store.receipts()
            if receipt.increment <= self._last
        ]

    def runs(self) -> list[datetime]:
        increments = (
            run_id for run_id in self._store.increments() if run_id <= self._last
        )
        return [datetime.fromisoformat(run_id) for run_id in increments]

    def stored_rows(self, name: str) -> DataFrame:
        return self._read_by_key(name, self.receipts())

    def examined_rows(self, names: Iterable[str]) -> dict[str, DataFrame]:
        names = list(dict.fromkeys(names))
        read_verified = partial(
            self._read_by_key, receipts=self.receipts(), verify=True
        )
        return dict(zip(names, run_in_parallel(self.spark, read_verified, names)))

    def _read_by_key(
        self, name: str, receipts: list[Receipt], verify: bool = False
    ) -> DataFrame:
        schema = stored_schema(self.model, name)
        bucketed_df = self._store.read_buckets(
            name, schema, receipts=receipts, verify=verify
        )
        return self._read(name, receipts) if bucketed_df is None else bucketed_df

    def _read(self, name: str, receipts: list[Receipt]) -> DataFrame:
        return self._store.read(
            name, stored_schema(self.model, name), receipts=receipts
        )

    def newest_relationship(self, child: str, parent: str) -> ForeignKeyRelationship:
        """Return the rows the latest run added to ``child`` and their candidate parent rows."""
        receipts = self.receipts()
        join_key = hash_column_name(parent)
        latest_receipts = [receipt for receipt in receipts if receipt.table == child][
            -1:
        ]
        child_df = self._read_by_key(child, latest_receipts)
        days, keys_df = None, child_df.select(join_key)
        if self.model.shares_event_day(self.model[child], self.model[parent]):
            days = [day for receipt in latest_receipts for day in receipt.days]
            keys_df = child_df.select(join_key, EVENT_DAY)
        schema = stored_schema(self.model, parent)
        key_count = sum(r.rows for r in latest_receipts)
        parent_df = self._store.read_buckets(
            parent, schema, receipts=receipts, days=days
        )
        if parent_df is None:
            parent_df = self._store.read_matching(
                parent, schema, keys_df, key_count, receipts=receipts, days=days
            )
        return ForeignKeyRelationship(child_df, parent_df, join_key)


class Vault(VaultSnapshot):
    """A writable vault that stores the tables of ``model`` under the ``root`` directory."""

    def __init__(self, spark: SparkSession, root: str, model: VaultModel):
        super().__init__(IncrementStore(spark, root), model)
        self.root = root
        self._expected_rows: Counter[str] = Counter()

    def expect(self, calendar: Mapping[datetime, LoadCoverage]) -> None:
        """Enable bucketing by hash key, with bucket counts sized for the loads in ``calendar``.

        Runs, checks and queries can then join and group by that key without a shuffle. Tables
        that are already bucketed keep their bucket counts, whether or not this is called.
        """
        self._expected_rows = Counter()
        for coverage in calendar.values():
            self._expected_rows.update(
                {name: stats.rows for name, stats in coverage.items()}
            )

    def create_tables(self) -> None:
        """Create missing tables as empty datasets with a schema, for plain Parquet readers."""

        def create_table(name: str) -> None:
            self._store.create(name, stored_schema(self.model, name))

        run_in_parallel(self.spark, create_table, self.model.names)

    def as_of(self, load_dts: datetime) -> VaultSnapshot:
        """Return a snapshot of the vault after the last run at or before ``load_dts``."""
        return VaultSnapshot(self._store, self.model, load_dts)

    def is_due(self, load_dts: datetime) -> bool:
        """Return True for a new run and False for the latest committed run; raise if older."""
        committed_runs = self.runs()
        if committed_runs and to_naive_utc(load_dts) < committed_runs[-1]:
            raise RunOrderError(
                f"run {load_dts} is older than the stored run {committed_runs[-1]}"
            )
        return to_naive_utc(load_dts) not in committed_runs

    def begin(
        self,
        sources: Mapping[str, DataFrame],
        load_dts: datetime,
        *,
        resume: bool = True,
        coverage: LoadCoverage | None = None,
    ) -> Run:
        """Start a run that the caller writes and commits in separate steps.

        Args:
            sources: Input DataFrames by source name.
            load_dts: Load timestamp, which must be later than that of any committed run.
            resume: Reuse tables completed by an interrupted attempt with the same timestamp.
                Disable this if the input has been corrected since that attempt.
            coverage: Precomputed source coverage, if available. Avoids a scan of the sources.
        """
        if not self.is_due(load_dts):
            raise RunOrderError(f"run {load_dts} is already stored")
        return Run(
            self._store,
            self.model,
            sources,
            load_dts,
            resume=resume,
            coverage=coverage,
            expected_rows=self._expected_rows,
        )

    def load(
        self,
        sources: Mapping[str, DataFrame],
        load_dts: datetime,
        *,
        resume: bool = True,
        audit: bool = True,
        coverage: LoadCoverage | None = None,
    ) -> bool:
        """Load one run atomically. Return True if it was loaded, or False if already committed.

        Repeating the latest run is a no-op. A run is rejected if it is older than that, or if it
        violates a not-null constraint, a length limit or, with ``audit``, a primary or foreign key.
        See :meth:`begin` for the other arguments.
        """
        if not self.is_due(load_dts):
            logger.info("run %s is already stored", load_dts)
            return False
        self.begin(sources, load_dts, resume=resume, coverage=coverage).commit(audit)
        return True

    def backfill(
        self,
        sources: Mapping[str, DataFrame],
        calendar: Mapping[datetime, LoadCoverage] | None = None,
        *,
        audit: bool = True,
    ) -> None:
        """Backfill an empty vault from sources with full load history, using one run per load.

        The result matches incremental loading, but only computed satellites are built run by run.
        If the job stops after committing some runs, :meth:`load` can add the rest.

        Args:
            calendar: Precomputed coverage of each load, if available.
        """
        if self.runs():
            raise RunOrderError("only an empty vault can be backfilled")
        if calendar is None:
            calendar = build_load_calendar(sources, self.model.event_times)
        if not calendar:
            return
        self.expect(calendar)
        buckets = choose_bucket_counts(
            self.spark, self.model, [], {}, self._expected_rows
        )
        receipts = write_raw_tables(
            self._store, self.model, sources, list(calendar), buckets
        )
        for load_dts, coverage in calendar.items():
            run_sources = filter_by_coverage(sources, coverage)
            run = self.begin(run_sources, load_dts, resume=False, coverage=coverage)
            run.adopt(receipts)
            run.commit(audit)

    def consolidate(self, min_runs: int) -> None:
        """Compact recent small increments, such as streaming output, once ``min_runs`` accumulate.

        Rows keep their load timestamps, but the earlier history is no longer available through
        :meth:`runs` and :meth:`as_of`.
        """

        def compact_table(name: str) -> list[Receipt]:
            return self._store.merge(name, min_runs, partial(self._read, name))

        receipts = self.receipts()
        if compacted := [
            receipt for name in self.model.names for receipt in compact_table(name)
        ]:
            self._store.summarise(receipts + compacted)

    def load_log(self) -> DataFrame:
        """Return inserted, closed, unchanged and cumulative row counts per run and table."""
        cumulative_window = Window.partitionBy("table").orderBy("increment")
        log_df = self._store.log().filter(
            F.col("table").isin(self.model.reported_names)
        )
        return log_df.select(
            F.to_timestamp_ntz("increment", F.lit("yyyyMMdd'T'HHmmss.SSSSSS")).alias(
                "load_dts"
            ),
            F.col("table").alias("table_name"),
            F.col("rows").alias("inserted"),
            F.col("counts")["closed"].alias("closed"),
            F.col("counts")["unchanged"].alias("unchanged"),
            F.sum("rows").over(cumulative_window).alias("total_rows"),
        )

    def merge_log(self, table_name: str) -> DataFrame:
        """Return new, changed, unchanged and absent key counts per run for a history table."""
        open_versions = F.sum("new_keys").over(
            Window.partitionBy("table_name").orderBy("load_dts")
        )
        return (
            self.load_log()
            .filter(F.col("table_name") == table_name)
            .withColumn("new_keys", F.expr("inserted - closed"))
            .withColumn("open_versions", open_versions)
            .selectExpr(
                "load_dts",
                "new_keys",
                "closed AS changed_keys",
                "unchanged AS unchanged_keys",
                "open_versions - inserted - unchanged AS absent_keys",
                "open_versions",
                "total_rows AS total_versions",
            )
        )

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Register each table as a temporary view of the same name and run a SQL query.

        ``:name`` placeholders are bound to ``parameters[name]`` as values, never interpolated as
        SQL. Timestamps are interpreted as UTC, matching those in the tables.
        """
        for name in self.model.names:
            self.table(name).createOrReplaceTempView(name)
        query_args = {
            name: instant(value) if isinstance(value, datetime) else value
            for name, value in (parameters or {}).items()
        }
        return self.spark.sql(query, args=query_args)
