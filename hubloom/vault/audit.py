"""Primary and foreign key validation that a run must pass before it is published.

Many constraints are guaranteed by the model: the loader deduplicates by key, and a parent that
derives its keys from the same source columns as its child contains all of the child's keys. All
other constraints are validated against the written rows.
"""

from collections.abc import Iterator
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubloom.operators.constraints import ConstraintError
from hubloom.operators.rows import union_all, filter_new_keys
from hubloom.schema import INT, TEXT
from hubloom.sources.increments import EVENT_DAY
from hubloom.vault.model import (
    LOAD_DTS,
    ComputedSatellite,
    Hub,
    Link,
    VaultTable,
    key_columns,
)

if TYPE_CHECKING:
    from hubloom.vault.run import Run


def validate_key_constraints(run: "Run") -> None:
    """Raise unless every key that the run wrote or references matches exactly one row.

    All vault keys are hashes, so a single aggregation validates every constraint. References are
    pre-aggregated per key before the shuffle, so hot parent keys do not cause skew. Co-bucketed
    tables are compared bucket by bucket, and only their violating keys are shuffled.
    """
    references = list(_collect_key_references(run))
    if not references:
        return
    violations_df = (
        union_all(references)
        .filter("key IS NOT NULL")
        .groupBy("key", "owner")
        .agg(
            F.expr("count_if(child IS NULL) AS holders"), F.expr("max(child) AS child")
        )
        .filter("holders != 1")
        .groupBy("owner", F.expr("if(holders = 0, child, NULL) AS child"))
        .agg(F.expr("count(*) AS broken_keys"))
    )
    names = run.model.names
    errors = sorted(
        (
            f"{row.broken_keys} repeated keys in {names[row.owner]}"
            if row.child is None
            else f"{row.broken_keys} keys of {names[row.child]} missing from {names[row.owner]}"
        )
        for row in violations_df.collect()
    )
    if errors:
        raise ConstraintError("; ".join(errors))


def _collect_key_references(run: "Run") -> Iterator[DataFrame]:
    """Yield DataFrames of ``key``, its ``owner`` table and, for foreign keys, the ``child`` table."""
    model = run.model

    def select_keys(
        df: DataFrame, key: Column, owner: str, child: str | None = None
    ) -> DataFrame:
        child_index = None if child is None else model.names.index(child)
        table_indexes = F.lit(model.names.index(owner)), F.lit(child_index).cast(INT)
        return df.select(key, *table_indexes).toDF("key", "owner", "child")

    for table in model.tables:
        children = [
            child
            for child in model.tables
            if table.name in child.parents
            and not _is_parent_guaranteed(run, child, table)
        ]
        if not children and _is_guaranteed_unique(run, table):
            continue
        key, unique_key = F.col(table.hash_column), F.concat_ws(
            "|", *_unique_key_columns(table)
        )
        if _are_co_bucketed(run, table, children):
            yield select_keys(_repeated(run, table), unique_key, table.name)
            child_dfs = {
                child.name: _find_orphan_keys(run, child, table) for child in children
            }
        else:
            yield select_keys(
                _get_candidate_key_rows(run, table, children), unique_key, table.name
            )
            child_dfs = {child.name: run.added(child.name) for child in children}
        for child, df in child_dfs.items():
            yield select_keys(df, key, table.name, child)


def _unique_key_columns(table: VaultTable) -> list[str]:
    """Return the columns that uniquely identify a table's rows within a single run."""
    return [column for column in table.primary_key if column != LOAD_DTS.name]


def _are_co_bucketed(run: "Run", table: VaultTable, children: list[VaultTable]) -> bool:
    bucket_specs = {
        (t.hash_column, run.receipt(t.name).buckets) for t in (table, *children)
    }
    return len(bucket_specs) == 1 and run.receipt(table.name).buckets > 0


def _repeated(run: "Run", table: VaultTable) -> DataFrame:
    """Return one row per occurrence of each duplicate key written by this run."""
    counts_df = (
        run.added(table.name, by_key=True).groupBy(*_unique_key_columns(table)).count()
    )
    if isinstance(table, Hub | Link):
        prior_df = _read_prior_rows(run, table, [table], by_key=True)
        prior_counts_df = prior_df.groupBy(table.hash_column).agg(
            F.expr("count(*) AS before")
        )
        counts_df = counts_df.join(prior_counts_df, table.hash_column, "left")
        counts_df = counts_df.withColumn(
            "count", F.col("count") + F.zeroifnull("before")
        )
    return counts_df.filter("count > 1").withColumn(
        "_holder", F.expr("explode(sequence(1L, count))")
    )


def _find_orphan_keys(run: "Run", child: VaultTable, parent: VaultTable) -> DataFrame:
    """Return the keys that this run wrote to ``child`` and that are missing from ``parent``."""
    join_key = [parent.hash_column]
    child_keys_df = run.added(child.name, by_key=True).select(*join_key)
    unmatched_df = filter_new_keys(
        child_keys_df, run.added(parent.name, by_key=True), join_key
    )
    return filter_new_keys(
        unmatched_df, _read_prior_rows(run, parent, [child], by_key=True), join_key
    )


def _get_candidate_key_rows(
    run: "Run", table: VaultTable, children: list[VaultTable]
) -> DataFrame:
    """Return the rows whose keys this run could duplicate or reference from ``children``."""
    added_df = run.added(table.name)
    if not isinstance(table, Hub | Link):
        return added_df
    probe_tables = children if _is_guaranteed_unique(run, table) else [table, *children]
    return added_df.union(_read_prior_rows(run, table, probe_tables))


def _read_prior_rows(
    run: "Run", table: VaultTable, probe_tables: list[VaultTable], by_key: bool = False
) -> DataFrame:
    """Read a superset of the table's prior rows whose keys this run wrote to ``probe_tables``."""
    receipts = [run.receipt(probe.name) for probe in probe_tables]
    days, key = None, [table.hash_column]
    if all(run.model.shares_event_day(probe, table) for probe in probe_tables):
        days, key = {day for receipt in receipts for day in receipt.days}, [
            *key,
            EVENT_DAY,
        ]
    keys_df = union_all(run.added(probe.name).select(*key) for probe in probe_tables)
    key_count = sum(receipt.rows for receipt in receipts)
    return run.earlier_among(table.name, keys_df, key_count, days, by_key=by_key)


def _is_guaranteed_unique(run: "Run", table: VaultTable) -> bool:
    """Return whether the table's keys are unique by construction.

    A computed satellite may return any rows, and keys with multiple string columns may collide.
    """
    if isinstance(table, ComputedSatellite):
        return False
    return all(
        sum(
            run.sources[source].schema[name].dataType == TEXT
            for name in key_columns(key)
        )
        <= 1
        for source, key in table.keys_by_source.items()
    )


def _is_parent_guaranteed(run: "Run", child: VaultTable, parent: VaultTable) -> bool:
    """Return whether both tables hashed the same values from the same source."""
    if (
        isinstance(child, ComputedSatellite)
        or {child.name, parent.name} & run.kept_tables
    ):
        return False
    key = child.hubs[parent.name] if isinstance(child, Link) else child.key
    if key is None:
        return True
    if parent.keys_by_source.get(child.source) != key:
        return False
    # A hub casts its key to the declared types before hashing it.
    key_fields = zip(key, parent.business_key) if isinstance(parent, Hub) else ()
    schema = run.sources[child.source].schema
    return all(
        schema[part].dataType == f.type
        for part, f in key_fields
        if isinstance(part, str)
    )
