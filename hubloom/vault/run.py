"""A single incremental vault load: write each table's new rows, audit them, then commit."""

import logging
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hubloom.functions.times import to_naive_utc, instant
from hubloom.operators.constraints import (
    raise_on_violation_counts,
    build_violation_counts,
)
from hubloom.operators.rows import conform_to_schema
from hubloom.runtime import run_in_dependency_order, run_in_parallel
from hubloom.schema import LOAD_TS
from hubloom.sources import files
from hubloom.sources.buckets import scan_by_bucket
from hubloom.sources.increments import IncrementStore, Receipt
from hubloom.sources.loads import LoadCoverage, build_load_calendar
from hubloom.vault.audit import validate_key_constraints
from hubloom.vault.deltas import KEY_EXISTS_COL, UNCHANGED_COL, build_candidate_rows
from hubloom.vault.expressions import keyed_rows, encode_and_bucket_rows
from hubloom.vault.layout import (
    prepare_sources,
    format_increment_id,
    stored_schema,
    choose_bucket_counts,
)
from hubloom.vault.model import (
    ComputedSatellite,
    Link,
    Satellite,
    VaultModel,
    VaultTable,
    get_table_dependencies,
)

logger = logging.getLogger(__name__)


class RunOrderError(ValueError):
    """Raised when a run is out of order relative to the vault's committed runs."""


class Run:
    """A load in progress. Its writes are not visible to readers until :meth:`commit`.

    Attributes:
        load_dts: Load timestamp. Business rules use its date as the current date.
        sources: Input DataFrames by source name.
        kept_tables: Tables reused from a previous attempt at this run.
        buckets: Bucket count for each table, or 0 if the table is not bucketed.
    """

    def __init__(
        self,
        store: IncrementStore,
        model: VaultModel,
        sources: Mapping[str, DataFrame],
        load_dts: datetime,
        *,
        resume: bool = True,
        coverage: LoadCoverage | None = None,
        expected_rows: Mapping[str, int] | None = None,
    ):
        self.model = model
        self.load_dts = to_naive_utc(load_dts)
        self.sources = {
            name: df.withColumn("load_dts", instant(load_dts))
            for name, df in prepare_sources(model, sources).items()
        }
        self.kept_tables: set[str] = set()
        self._store = store
        self._resume = resume
        self._increment = format_increment_id(load_dts)
        self._committed = store.receipts()
        self._written: dict[str, Receipt] = {}
        self._coverage = self._measure_coverage() if coverage is None else coverage
        self._shared: dict[str, DataFrame] = {}
        self.buckets = choose_bucket_counts(
            store.spark,
            model,
            self._committed,
            self._coverage or {},
            expected_rows or {},
        )

    def _measure_coverage(self) -> LoadCoverage | None:
        """Scan the sources for their coverage, unless there is no history to prune by event day."""
        if not self._committed:
            return None
        single_load_sources = {
            name: df.withColumn(LOAD_TS.name, F.col("load_dts"))
            for name, df in self.sources.items()
        }
        return build_load_calendar(single_load_sources, self.model.event_times).get(
            self.load_dts, {}
        )

    def _read(
        self, name: str, receipts: list[Receipt], days: Collection[int] | None
    ) -> DataFrame:
        return self._store.read(
            name, stored_schema(self.model, name), receipts=receipts, days=days
        )

    def _read_buckets(
        self, name: str, receipts: list[Receipt], days: Collection[int] | None
    ) -> DataFrame | None:
        schema = stored_schema(self.model, name)
        return self._store.read_buckets(name, schema, receipts=receipts, days=days)

    def keyed_rows(self, table: Link | Satellite) -> DataFrame:
        """Return a table's source rows with their hash key, bucketed if the table is bucketed."""
        if table.name in self._shared:
            return self._shared[table.name]
        return keyed_rows(self.sources[table.source], table, self.buckets[table.name])

    def earlier(self, name: str, days: Collection[int] | None = None) -> DataFrame:
        """Read the rows committed by previous runs, optionally restricted to some event days."""
        return self._read(name, self._committed, days)

    def added(self, name: str, *, by_key: bool = False) -> DataFrame:
        """Read the rows this run wrote to a table, preserving any bucketing if ``by_key``."""
        receipts = [self._written[name]]
        bucketed_df = self._read_buckets(name, receipts, None) if by_key else None
        return self._read(name, receipts, None) if bucketed_df is None else bucketed_df

    def added_by_bucket(self, name: str) -> DataFrame:
        """Like :meth:`added`, with one task per bucket, for rules that emit a row per input row."""
        bucketed_df = self._read_buckets(name, [self._written[name]], None)
        return self.added(name) if bucketed_df is None else scan_by_bucket(bucketed_df)

    def receipt(self, name: str) -> Receipt:
        """Return this run's write metadata for a table, including its row count and event days."""
        return self._written[name]

    def so_far(self, name: str, days: Collection[int] | None = None) -> DataFrame:
        """Read a table including this run's rows, optionally restricted to some event days."""
        return self._read(name, [*self._committed, self._written[name]], days)

    def row_count(self, name: str, days: Collection[int] | None = None) -> int:
        """Return an upper bound on a table's current row count, using only receipt metadata."""
        receipts = [*self._committed, *self._written.values()]
        return sum(r.rows for r in receipts if r.table == name and r.has_rows(days))

    def earlier_among(
        self,
        name: str,
        keys_df: DataFrame,
        key_count: int,
        days: Collection[int] | None,
        *,
        by_key: bool = False,
    ) -> DataFrame:
        """Read a superset of a table's committed rows that match ``keys_df``.

        See :meth:`IncrementStore.read_matching`.

        Args:
            by_key: The result is only joined or grouped by hash key, so whole buckets may be read.
        """
        if (
            by_key
            and (bucketed_df := self._read_buckets(name, self._committed, days))
            is not None
        ):
            return bucketed_df
        schema = stored_schema(self.model, name)
        return self._store.read_matching(
            name, schema, keys_df, key_count, receipts=self._committed, days=days
        )

    def comparable(
        self, name: str, keys_df: DataFrame, *, by_key: bool = False
    ) -> DataFrame:
        """Like :meth:`earlier_among`, assuming at most one key per row of the table's sources."""
        table = self.model[name]
        coverage = self._coverage or {}
        max_keys = sum(
            coverage[source].rows for source in coverage.keys() & table.keys_by_source
        )
        days = self.event_days(self.model.event_source(table))
        return self.earlier_among(name, keys_df, max_keys, days, by_key=by_key)

    def event_days(self, source: str | None) -> Sequence[int] | None:
        """Return this run's event days for a source, or None if all days must be read."""
        if source is None or self._coverage is None:
            return None
        return self._coverage[source].days if source in self._coverage else []

    def delivers(self, source: str) -> bool:
        """Return whether this run includes a source. An initial load includes all by default."""
        return self._coverage is None or source in self._coverage

    def adopt(self, receipts: Iterable[Receipt]) -> None:
        """Register this run's receipts for tables that were bulk-written for multiple runs."""
        run_receipts = (
            receipt for receipt in receipts if receipt.increment == self._increment
        )
        self._written |= {receipt.table: receipt for receipt in run_receipts}

    def write(self, names: Iterable[str] | None = None) -> None:
        """Write the named tables (all by default), in parallel where dependencies allow."""
        selected_model = self.model if names is None else self.model.only(*names)
        pending = [
            table for table in selected_model.tables if table.name not in self._written
        ]
        # Chains of computed tables are the critical path, so schedule them and their inputs first.
        upstream = {name for table in pending for name in get_table_dependencies(table)}
        pending.sort(
            key=lambda table: table.name not in upstream
            and not get_table_dependencies(table)
        )
        dependencies = {table.name: get_table_dependencies(table) for table in pending}
        with self._sharing_sources(pending):
            run_in_dependency_order(
                self._store.spark, self._write_or_resume, dependencies
            )

    @contextmanager
    def _sharing_sources(self, tables: list[VaultTable]) -> Iterator[None]:
        """Shuffle a source once for a link and its satellites, and cache it while they load.

        Rows are cached in encoded form because the cache competes for memory with downstream sorts.
        """
        links = {
            t.name: t
            for t in tables
            if isinstance(t, Link) and self.buckets[t.name] > 1
        }
        cached_dfs = []
        for table in tables:
            link = links.get(table.parent) if isinstance(table, Satellite) else None
            if link and link.keys_by_source == table.keys_by_source:
                if link.name not in self._shared:
                    source_df = self.sources[link.source]
                    encoded_df, decoded_columns = encode_and_bucket_rows(
                        source_df, link, self.buckets[link.name]
                    )
                    # Make the plan unique: Spark caches by plan, and another vault may be loading
                    # the same source.
                    cached_dfs.append(
                        encoded_df.withColumn("_run", F.lit(id(self))).persist()
                    )
                    self._shared[link.name] = cached_dfs[-1].select(*decoded_columns)
                self._shared[table.name] = self._shared[link.name]
        try:
            # Materialize each cache first; the planner only sees its partitioning afterwards.
            run_in_parallel(self._store.spark, lambda df: df.count(), cached_dfs)
            yield
        finally:
            self._shared.clear()
            for df in cached_dfs:
                df.unpersist()

    def commit(self, audit: bool = True) -> None:
        """Write the remaining tables, validate key constraints if ``audit``, and commit the run."""
        self.write()
        if audit:
            validate_key_constraints(self)
        receipts = [self._written[name] for name in self.model.names]
        self._store.commit(self._increment, receipts)
        for receipt in receipts:
            log_args = (receipt.table, receipt.rows, receipt.counts["closed"])
            logger.info("run %s: %s inserted %d, closed %d", self.load_dts, *log_args)

    def _write_or_resume(self, name: str) -> None:
        """Write a table, then save a receipt file alongside its data to mark it complete.

        A retry reuses a completed table unless another run has been committed in the meantime.
        """
        spark = self._store.spark
        last_increment = self._committed[-1].increment if self._committed else "nothing"
        receipt_path = f"{self._store.location(name, self._increment)}/_receipt-after-{last_increment}"
        if self._resume and files.exists(spark, receipt_path):
            logger.info("run %s: %s kept from an earlier attempt", self.load_dts, name)
            receipt = Receipt.from_json(files.read_text(spark, receipt_path))
            self.kept_tables.add(name)
        else:
            receipt = self._write_table(self.model[name])
            files.write_text_atomically(spark, receipt_path, receipt.to_json())
        self._written[name] = receipt

    def _write_table(self, table: VaultTable) -> Receipt:
        candidates_df = build_candidate_rows(table, self)
        record_source_override = (
            isinstance(table, ComputedSatellite) and table.record_source
        )
        metadata_columns = {
            "load_dts": instant(self.load_dts),
            "record_source": F.lit(record_source_override or self.model.record_source),
            **{
                flag: F.lit(False)
                for flag in (KEY_EXISTS_COL, UNCHANGED_COL)
                if flag not in candidates_df.columns
            },
        }
        schema = stored_schema(self.model, table.name)
        observation = Observation()
        inserts_df = (
            conform_to_schema(
                candidates_df.withColumns(metadata_columns),
                schema,
                KEY_EXISTS_COL,
                UNCHANGED_COL,
            )
            .observe(
                observation,
                F.expr(
                    f"count_if({KEY_EXISTS_COL} AND NOT {UNCHANGED_COL}) AS changed"
                ),
                F.expr(f"count_if({UNCHANGED_COL}) AS unchanged"),
                *build_violation_counts(table.fields),
            )
            .filter(f"NOT {UNCHANGED_COL}")
            .drop(KEY_EXISTS_COL, UNCHANGED_COL)
        )
        receipt = self._store.write(
            table.name, self._increment, inserts_df, self.buckets[table.name]
        )

        metrics = observation.get
        changed_count = metrics.pop("changed")
        unchanged_count = metrics.pop("unchanged")
        raise_on_violation_counts(table.name, metrics)
        closed_count = changed_count if table.end_dated else 0
        return replace(
            receipt, counts={"closed": closed_count, "unchanged": unchanged_count}
        )
