"""Data quality checks for a loaded vault. They log warnings and never fail a job."""

import logging
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubloom.operators.constraints import ForeignKeyRelationship, count_orphans
from hubloom.operators.rows import aggregate_per_table, union_all
from hubloom.vault.model import Link, Satellite, VaultModel, hash_column_name
from hubloom.vault.reader import VaultReader
from hubloom.vault.stored import VaultSnapshot

logger = logging.getLogger(__name__)

PASSED = "passed"
PASSED_WITH_WARNINGS = "with warnings"

# (child table name, parent table name)
TablePair = tuple[str, str]


class CheckResult(NamedTuple):
    """The result of a single check."""

    check_kind: str
    check_name: str
    observed: int
    is_issue: bool


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, row_count)`` for each table, including empty ones."""
    marker_dfs = {
        name: df.select(F.lit(1).alias("mark")) for name, df in tables.items()
    }
    return aggregate_per_table(
        marker_dfs, "table_name", F.count("mark").alias("row_count")
    )


def check_row_counts(vault: VaultReader) -> DataFrame:
    """Count the rows in each table and flag empty tables as issues."""
    counts_df = count_rows(
        {name: vault.stored_rows(name) for name in vault.model.reported_names}
    )
    return counts_df.selectExpr(
        "table_name AS check_name", "row_count AS observed", "row_count = 0 AS is_issue"
    )


def check_orphan_counts(vault: VaultReader, pairs: Iterable[TablePair]) -> DataFrame:
    """Count orphan rows per pair, in checks named ``child->parent``. Any orphan is an issue."""
    pairs = list(pairs)
    tables = vault.examined_rows(name for pair in pairs for name in pair)
    relationships = {
        (child, parent): ForeignKeyRelationship(
            tables[child], tables[parent], hash_column_name(parent)
        )
        for child, parent in pairs
    }
    return _build_orphan_checks(vault.model, relationships)


def _build_orphan_checks(
    model: VaultModel, relationships: Mapping[TablePair, ForeignKeyRelationship]
) -> DataFrame:
    """Build an orphan check for each relationship.

    A satellite is co-bucketed with its parent, but a link's keys must be shuffled for each hub.
    """
    relationships_by_name = {
        "->".join(pair): relationship for pair, relationship in relationships.items()
    }
    link_check_names = [
        "->".join(pair) for pair in relationships if isinstance(model[pair[0]], Link)
    ]
    counts_df = count_orphans(relationships_by_name, shuffled_hashes=link_check_names)
    return counts_df.selectExpr("check_name", "orphan_rows AS observed", "is_issue")


def check_open_version_counts(vault: VaultReader) -> DataFrame:
    """Count the open versions in each history satellite. The count is never flagged as an issue."""
    key_counts = _count_hash_keys(vault, _history_satellite_names(vault.model))
    counts_df = aggregate_per_table(
        key_counts, "check_name", F.count("key").alias("observed")
    )
    return counts_df.withColumn("is_issue", F.lit(False))


def build_check_report(
    vault: VaultReader, pairs: Iterable[TablePair] | None = None
) -> DataFrame:
    """Build a report on the whole vault with one row per check, each with the overall verdict.

    Args:
        pairs: the foreign keys to check for orphans. Defaults to all required foreign keys.
    """
    pairs = _required_foreign_keys(vault.model) if pairs is None else list(pairs)
    checks_df = _combine_with_count_checks(
        vault, check_orphan_counts(vault, pairs) if pairs else None
    )
    verdict = F.when(F.bool_or("is_issue"), PASSED_WITH_WARNINGS).otherwise(PASSED)
    return checks_df.agg(
        F.collect_list(F.struct(*CheckResult._fields)).alias("checks"),
        verdict.alias("verdict"),
    ).select(F.inline("checks"), "verdict")


def _combine_with_count_checks(
    vault: VaultReader, orphan_checks_df: DataFrame | None
) -> DataFrame:
    checks_by_kind = {"row_count": check_row_counts(vault)}
    if orphan_checks_df is not None:
        checks_by_kind["orphans"] = orphan_checks_df
    if _history_satellite_names(vault.model):
        checks_by_kind["current"] = check_open_version_counts(vault)
    return union_all(
        df.select(F.lit(kind).alias("check_kind"), "*")
        for kind, df in checks_by_kind.items()
    )


def check_latest_run(
    vault: VaultSnapshot, pairs: Iterable[TablePair]
) -> list[CheckResult]:
    """Run the checks from :func:`build_check_report` without shuffling the event history.

    Rows and open versions are counted from the stored files, and a row count that differs from the
    total in the table's receipts is also an issue. Only the latest run's rows are checked for
    orphans, since older rows were checked after their own runs.
    """
    expected_counts: Counter[str] = Counter()
    for receipt in vault.receipts():
        expected_counts[receipt.table] += receipt.rows
    relationships = {pair: vault.newest_relationship(*pair) for pair in pairs}
    results = _combine_with_count_checks(
        vault,
        _build_orphan_checks(vault.model, relationships) if relationships else None,
    ).collect()
    return [
        CheckResult(
            kind,
            name,
            count,
            is_issue or (kind == "row_count" and count != expected_counts[name]),
        )
        for kind, name, count, is_issue in results
    ]


def log_checks(checks: Iterable[CheckResult]) -> str:
    """Log each check and the overall verdict, with issues as warnings, and return the verdict."""
    verdict = PASSED
    for check in sorted(checks):
        level = logging.WARNING if check.is_issue else logging.INFO
        logger.log(
            level, "%s %s: %d", check.check_kind, check.check_name, check.observed
        )
        if check.is_issue:
            verdict = PASSED_WITH_WARNINGS
    logger.log(
        logging.INFO if verdict == PASSED else logging.WARNING,
        "vault checks: %s",
        verdict,
    )
    return verdict


def log_report(report_df: DataFrame) -> str:
    """Log a report from :func:`build_check_report` and return its verdict."""
    return log_checks(
        CheckResult(*row) for row in report_df.select(*CheckResult._fields).collect()
    )


def fingerprints(vault: VaultReader) -> DataFrame:
    """Compute metrics for reconciling two copies of a vault without transferring their rows.

    Each table gets a row count, a distinct hash key count, and a checksum that sums the first six
    hex digits of its keys.
    """
    return aggregate_per_table(
        _count_hash_keys(vault, vault.model.reported_names),
        "table_name",
        F.expr("zeroifnull(sum(copies) FILTER (WHERE key IS NOT NULL)) AS row_count"),
        F.expr("count(key) AS distinct_keys"),
        F.expr(
            "zeroifnull(sum(copies * bigint(conv(left(key, 6), 16, 10)))) AS key_sum"
        ),
    )


def _count_hash_keys(
    vault: VaultReader, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Count each table's rows per hash key as ``copies``, aggregating within its buckets."""
    row_count = F.count("*").alias("copies")
    return {
        name: df.groupBy(F.col(vault.model[name].hash_column).alias("key")).agg(
            row_count
        )
        for name, df in vault.examined_rows(table_names).items()
    }


def _history_satellite_names(model: VaultModel) -> list[str]:
    return [t.name for t in model.tables if isinstance(t, Satellite) and t.end_dated]


def _required_foreign_keys(model: VaultModel) -> list[TablePair]:
    return [
        (table.name, parent)
        for table in model.tables
        for parent in table.parents
        if parent in model.names
        and any(f.required and f.name == hash_column_name(parent) for f in table.fields)
    ]
