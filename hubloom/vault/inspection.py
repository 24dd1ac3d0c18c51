"""Full integrity scan of a stored vault, to detect corruption introduced after a run's audit."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubloom.operators import skew
from hubloom.operators.rows import union_all, filter_new_keys
from hubloom.runtime import run_in_parallel, materialize
from hubloom.vault.expressions import diff_hash, key_hash
from hubloom.vault.model import Hub, Satellite, VaultTable, hash_column_name
from hubloom.vault.reader import VaultReader

VIOLATION_COLUMNS = ("surplus_rows", "orphan_rows", "wrong_hash_rows", "too_long_rows")


def inspect_tables(vault: VaultReader) -> DataFrame:
    """Count integrity violations across all stored rows of each table, without modifying data.

    Returns:
        One row per ``table_name``, with its ``row_count`` and these violation counts:

        - ``surplus_rows``: duplicates beyond the first row for each primary key.
        - ``orphan_rows``: rows with a foreign key that is missing from the parent table.
        - ``wrong_hash_rows``: rows whose stored hash differs from the recomputed one. Null for
          tables other than hubs and history satellites, as they may not store the hash inputs.
        - ``too_long_rows``: rows with a string that exceeds the maximum length in the model.
    """
    model = vault.model
    tables = [model[name] for name in model.reported_names]
    stored_dfs = vault.examined_rows(model.reported_names)
    return union_all(
        run_in_parallel(
            vault.spark, lambda table: _count_violations(stored_dfs, table), tables
        )
    )


def _count_violations(
    stored_dfs: Mapping[str, DataFrame], table: VaultTable
) -> DataFrame:
    df = stored_dfs[table.name]
    exceeds_max_length = F.lit(False)
    for column in table.fields:
        if column.max_length is not None:
            exceeds_max_length |= F.length(column.name) > column.max_length
    hash_mismatch = _hash_mismatch_condition(df, table)
    flags = {
        "wrong_hash_rows": F.lit(False) if hash_mismatch is None else hash_mismatch,
        "too_long_rows": exceeds_max_length,
    }
    per_key_df = df.groupBy(*table.primary_key).agg(
        F.count("*").alias("row_count"),
        (F.count("*") - 1).alias("surplus_rows"),
        *(F.count_if(flag).alias(name) for name, flag in flags.items()),
    )
    totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("row_count", *VIOLATION_COLUMNS)
    )
    counts_df = union_all(
        [per_key_df.drop(*table.primary_key), _count_orphans(stored_dfs, table)]
    )
    report_df = counts_df.agg(F.lit(table.name).alias("table_name"), *totals)
    if hash_mismatch is None:
        return report_df.withColumn("wrong_hash_rows", F.lit(None).cast("bigint"))
    return report_df


def _count_orphans(stored_dfs: Mapping[str, DataFrame], table: VaultTable) -> DataFrame:
    """Return partial counts that sum to a table's ``orphan_rows``.

    The missing keys are computed first. If they are few enough to broadcast, rows are flagged
    without a shuffle. Otherwise, rows are pre-aggregated by the foreign keys still to be checked.
    """
    df, missing_dfs = stored_dfs[table.name], {}
    for parent in stored_dfs.keys() & set(table.parents):
        key = hash_column_name(parent)
        missing_df = filter_new_keys(
            df.select(key).distinct(), stored_dfs[parent], [key]
        )
        missing_dfs[key] = materialize(
            missing_df.withColumn("_is_missing", F.lit(True)), "missing"
        )
    missing_counts = {
        key: missing_df.count() for key, missing_df in missing_dfs.items()
    }
    keys = sorted(filter(missing_counts.get, missing_counts), key=missing_counts.get)
    df = df.selectExpr(*keys, "false AS _is_orphan", "1L AS _rows")
    for i, key in enumerate(keys):
        if missing_counts[key] > skew.BROADCAST_ROWS:
            df = df.groupBy(*keys[i:], "_is_orphan").agg(F.sum("_rows").alias("_rows"))
        if missing_counts[key] > skew.BROADCAST_ROWS and key == keys[-1]:
            flagged_df = df.join(missing_dfs[key], key, "left")
        else:
            df = df.withColumn("_spread", F.hash(*keys[i:]))
            flagged_df = skew.lookup_join(
                df,
                missing_dfs[key],
                [key],
                how="left",
                lookup_rows=missing_counts[key],
                spread_by="_spread",
            )
        is_orphan = "_is_orphan OR _is_missing IS NOT NULL AS _is_orphan"
        df = flagged_df.selectExpr(*keys[i + 1 :], is_orphan, "_rows")
    return df.filter("_is_orphan").selectExpr("_rows AS orphan_rows")


def _hash_mismatch_condition(df: DataFrame, table: VaultTable) -> Column | None:
    if isinstance(table, Hub):
        parts = tuple(part.name for part in table.business_key)
        return ~key_hash(df, parts).eqNullSafe(F.col(table.hash_column))
    if isinstance(table, Satellite) and table.end_dated:
        source_to_target = {
            column.source_column: column.name for column in table.attributes
        }
        if source_to_target.keys() >= set(table.diff_columns):
            columns = [source_to_target[name] for name in table.diff_columns]
            return ~diff_hash(df, columns).eqNullSafe(F.col("hash_diff"))
    return None
