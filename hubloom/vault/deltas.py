"""Compute the rows that an incremental run adds to each type of table."""

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubloom.operators.rows import distinct_new_rows, drop_null_rows
from hubloom.vault import expressions
from hubloom.vault.layout import get_event_day_columns
from hubloom.vault.model import (
    Hub,
    Link,
    Satellite,
    VaultTable,
    Versioning,
    key_columns,
)

if TYPE_CHECKING:
    from hubloom.vault.run import Run

# Optional flags on a run's candidate rows: whether the key already exists in the table, and whether
# the row matches the key's latest version. Unchanged rows are counted but not stored.
KEY_EXISTS_COL = "_known"
UNCHANGED_COL = "_unchanged"


def build_candidate_rows(table: VaultTable, run: "Run") -> DataFrame:
    """Build a table's rows from this run's sources, without load timestamp or record source."""
    if isinstance(table, Hub):
        return _find_new_hub_keys(table, run)
    if isinstance(table, Link):
        return _find_new_link_rows(table, run)
    if isinstance(table, Satellite):
        return _get_incoming_versions(table, run)
    return table.compute(run)


def _find_new_hub_keys(hub: Hub, run: "Run") -> DataFrame:
    """Find new hub keys by comparing raw business keys, so only distinct new keys are hashed."""
    keys_df = expressions.extract_business_keys(
        hub, run.sources, *get_event_day_columns(run.model, hub)
    )
    new_keys_df = distinct_new_rows(keys_df, run.comparable(hub.name, keys_df))
    return expressions.with_hub_hash(new_keys_df, hub, run.buckets[hub.name])


def _find_new_link_rows(link: Link, run: "Run") -> DataFrame:
    """Find new link rows, deduplicating plain relationships before hashing them.

    Events rarely have duplicates, so they are deduplicated by hash key and the join reuses that
    shuffle. A left join is used because Spark would push an anti join below the shuffle and
    shuffle twice.
    """
    source_df = run.sources[link.source]
    if run.model.is_plain_relationship(link):
        columns = key_columns(link.key)
        keys_df = drop_null_rows(source_df, columns).select(*columns).distinct()
        incoming_df = expressions.with_table_hash(keys_df, link, run.buckets[link.name])
    else:
        incoming_df = expressions.deduplicate_by_hash_key(run.keyed_rows(link), link)
    existing_df = run.comparable(
        link.name, _get_source_hash_keys(link, run), by_key=True
    )
    existing_df = existing_df.select(link.hash_column, F.lit(True).alias("_stored"))
    new_df = incoming_df.join(existing_df, link.hash_column, "left").filter(
        "_stored IS NULL"
    )
    return expressions.with_link_columns(new_df, link)


def _get_source_hash_keys(table: Link | Satellite, run: "Run") -> DataFrame:
    hashed_df = expressions.with_table_hash(run.sources[table.source], table)
    return hashed_df.select(table.hash_column, *get_event_day_columns(run.model, table))


def _get_incoming_versions(satellite: Satellite, run: "Run") -> DataFrame:
    keyed_df = run.keyed_rows(satellite)
    if satellite.versioning is not Versioning.DELIVERIES:
        incoming_df = expressions.deduplicate_by_hash_key(keyed_df, satellite)
    elif run.buckets[satellite.name]:
        incoming_df = expressions.deduplicate_by_hash_key(
            keyed_df, satellite, per=key_columns(satellite.key)
        )
    else:
        incoming_df = expressions.deduplicate_by_business_key(
            run.sources[satellite.source], satellite
        )
    versions_df = expressions.with_hash_diff(incoming_df, satellite)
    if satellite.versioning is not Versioning.DELIVERIES:
        versions_df = _compare_with_latest_version(versions_df, satellite, run)
    return expressions.with_attributes(versions_df, satellite.attributes)


def _compare_with_latest_version(
    incoming_df: DataFrame, satellite: Satellite, run: "Run"
) -> DataFrame:
    """Add change flags and the next ``version_no``, based on each key's latest stored version."""
    latest_df = (
        run.comparable(
            satellite.name, _get_source_hash_keys(satellite, run), by_key=True
        )
        .groupBy(satellite.hash_column)
        .agg(
            F.expr("max_by(hash_diff, load_dts) AS _open_diff"),
            F.expr("count(*) AS _stored"),
        )
    )
    return incoming_df.join(latest_df, satellite.hash_column, "left").withColumns(
        {
            KEY_EXISTS_COL: F.expr("_open_diff IS NOT NULL"),
            UNCHANGED_COL: F.expr("hash_diff <=> _open_diff"),
            "version_no": F.expr("coalesce(_stored, 0) + 1"),
        }
    )
