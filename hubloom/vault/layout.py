"""Storage layout of a vault: increment IDs, table schemas and bucket counts."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hubloom.functions.times import to_naive_utc
from hubloom.schema import INT, Field, schema_from_fields
from hubloom.sources.buckets import choose_bucket_count, fits_in_buckets
from hubloom.sources.increments import EVENT_DAY, Receipt, to_event_day
from hubloom.sources.loads import LoadCoverage
from hubloom.vault.model import ComputedSatellite, VaultModel, VaultTable


def format_increment_id(load_dts: datetime) -> str:
    """Format a run's load timestamp as its increment ID, such as ``20250903T030000.000000``."""
    return (
        to_naive_utc(load_dts)
        .isoformat(timespec="microseconds")
        .replace("-", "")
        .replace(":", "")
    )


def get_event_day_columns(model: VaultModel, table: VaultTable) -> list[str]:
    """Return ``[EVENT_DAY]`` if the table has an event day column, otherwise an empty list."""
    return [EVENT_DAY] if model.is_dated(table) else []


def stored_schema(model: VaultModel, name: str) -> StructType:
    """Return a table's storage schema: its declared columns plus the event day, if it has one."""
    table = model[name]
    return schema_from_fields(
        [
            *table.fields,
            *(Field(day, INT) for day in get_event_day_columns(model, table)),
        ]
    )


def choose_bucket_counts(
    spark: SparkSession,
    model: VaultModel,
    receipts: Iterable[Receipt],
    coverage: LoadCoverage,
    expected_rows: Mapping[str, int],
) -> dict[str, int]:
    """Return the bucket count for each table that a run writes, or 0 for unbucketed files.

    A hub or link and its satellites share a bucket count, which is kept until a single run exceeds
    its capacity. A computed satellite uses the same count if it is derived from its parent's rows,
    which are already bucketed.

    Args:
        coverage: the load coverage of the run's sources.
        expected_rows: each source's row count across all known loads. If empty, unbucketed tables
            stay unbucketed.
    """
    existing_buckets = {receipt.table: receipt.buckets for receipt in receipts}

    def get_bucket_count(table: VaultTable) -> int:
        if isinstance(table, ComputedSatellite) and table.parent not in table.inputs:
            return 0
        related_tables = [
            other for other in model.tables if other.hash_column == table.hash_column
        ]
        sources = {
            source for other in related_tables for source in other.keys_by_source
        }
        incoming_rows = sum(
            coverage[source].rows for source in sources & coverage.keys()
        )
        current_buckets = max(
            existing_buckets.get(other.name, 0) for other in related_tables
        )
        if fits_in_buckets(current_buckets, incoming_rows) or not (
            current_buckets or expected_rows
        ):
            return current_buckets
        expected_total = sum(expected_rows.get(source, 0) for source in sources)
        return choose_bucket_count(spark, max(incoming_rows, expected_total))

    return {table.name: get_bucket_count(table) for table in model.tables}


def prepare_sources(
    model: VaultModel, sources: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Validate and return the sources that a model reads, adding the event day to event sources."""
    model.check_sources(sources)
    prepared_sources = {name: sources[name] for name in model.sources}
    for name in prepared_sources.keys() & model.event_times.keys():
        df = prepared_sources[name]
        prepared_sources[name] = df.withColumn(
            EVENT_DAY, to_event_day(df[model.event_times[name]])
        )
    return prepared_sources
