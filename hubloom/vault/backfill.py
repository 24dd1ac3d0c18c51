"""Backfill hubs, links and satellites for many historical runs in a single pass.

Incremental loading compares each load with all previous ones. A single pass shuffles each row a
fixed number of times, regardless of the number of runs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hubloom.functions.times import timestamp_array_literal
from hubloom.operators.constraints import (
    raise_on_violation_counts,
    build_violation_counts,
)
from hubloom.operators.rows import conform_to_schema, union_all
from hubloom.runtime import run_in_parallel
from hubloom.schema import BOOLEAN, TEXT
from hubloom.sources.increments import (
    EVENT_DAY,
    IncrementStore,
    Receipt,
    schema_with_event_day,
)
from hubloom.vault.layout import format_increment_id, stored_schema
from hubloom.vault.model import ComputedSatellite, VaultModel, VaultTable
from hubloom.vault.virtual import VirtualVault

_CLOSES_PREVIOUS_COL = "_closes_previous"
_RECEIPT_INPUT_SCHEMA = schema_with_event_day(
    increment=TEXT, **{_CLOSES_PREVIOUS_COL: BOOLEAN}
)


def write_raw_tables(
    store: IncrementStore,
    model: VaultModel,
    sources: Mapping[str, DataFrame],
    runs: Sequence[datetime],
    buckets: Mapping[str, int],
) -> list[Receipt]:
    """Write all tables except computed satellites and return a receipt per table and run.

    Nothing is committed. The receipts count closed versions, but not unchanged rows.

    Args:
        buckets: the bucket count per table. The task that computes a bucket also writes it.
    """
    virtual_vault = VirtualVault(store.spark, sources, model, buckets)
    tables = [
        table for table in model.tables if not isinstance(table, ComputedSatellite)
    ]
    increment_ids = [format_increment_id(run) for run in runs]
    increment_col = F.map_from_arrays(
        timestamp_array_literal(runs), F.lit(increment_ids)
    )[F.col("load_dts")]

    def write_table(table: VaultTable) -> DataFrame:
        closes_previous = F.col("version_no") > 1 if table.end_dated else F.lit(False)
        metadata_cols = {
            "increment": increment_col,
            _CLOSES_PREVIOUS_COL: closes_previous,
        }
        violations = Observation()
        df = virtual_vault.stored_rows(table.name).withColumns(metadata_cols)
        df = conform_to_schema(df, stored_schema(model, table.name), *metadata_cols)
        df = df.observe(violations, *build_violation_counts(table.fields))
        output_path = store.write_many(table.name, df, buckets[table.name])
        raise_on_violation_counts(table.name, violations.get)
        written_df = store.spark.read.schema(_RECEIPT_INPUT_SCHEMA).parquet(output_path)
        return written_df.withColumn("table", F.lit(table.name))

    written_receipts = _build_receipts(
        union_all(run_in_parallel(store.spark, write_table, tables))
    )
    receipts = [
        written_receipts.get((run, table.name))
        or Receipt(run, table.name, 0, counts={"closed": 0})
        for run in increment_ids
        for table in tables
    ]
    return [replace(receipt, buckets=buckets[receipt.table]) for receipt in receipts]


def _build_receipts(written_df: DataFrame) -> dict[tuple[str, str], Receipt]:
    stats_df = written_df.groupBy("increment", "table").agg(
        F.count("*"),
        F.sort_array(F.collect_set(EVENT_DAY)),
        F.count_if(_CLOSES_PREVIOUS_COL),
    )
    return {
        (increment, table): Receipt(
            increment, table, row_count, days, counts={"closed": closed_count}
        )
        for increment, table, row_count, days, closed_count in stats_df.collect()
    }
