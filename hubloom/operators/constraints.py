"""Database-style constraint checks for DataFrames.

Each check returns a report. With ``enforce=True`` it raises on any violation instead, so calling
it before a write keeps invalid rows out of a table.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubloom.functions.hashing import compact_hash
from hubloom.operators.rows import aggregate_per_table, all_not_null
from hubloom.schema import Field

_MAX_ERROR_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised when rows violate a declared constraint."""


class ForeignKeyRelationship(NamedTuple):
    """A child table that references a parent table through a shared key column."""

    child: DataFrame
    parent: DataFrame
    key: str


def raise_on_violations(violations_df: DataFrame, message: str) -> None:
    """Raise :class:`ConstraintError`, with a few examples, if there are any violations."""
    examples = violations_df.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise ConstraintError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def build_violation_counts(fields: Iterable[Field]) -> list[Column]:
    """Build aggregates that count nulls in required columns and strings over their max length."""
    count_exprs = []
    for field in fields:
        name = field.name
        if field.required:
            count_exprs.append(f"count_if(`{name}` IS NULL) AS `nulls in {name}`")
        if field.max_length is not None:
            count_exprs.append(
                f"count_if(length(`{name}`) > {field.max_length}) AS `too long in {name}`"
            )
    return [F.expr(count_expr) for count_expr in count_exprs]


def raise_on_violation_counts(table_name: str, counts: Mapping[str, int]) -> None:
    """Raise :class:`ConstraintError` if any count from :func:`build_violation_counts` is nonzero."""
    if violations := [
        f"{count} {description}" for description, count in counts.items() if count
    ]:
        raise ConstraintError(f"{table_name}: {', '.join(violations)}")


def check_not_null(
    df: DataFrame,
    columns: Sequence[str],
    *,
    per: Sequence[str] = (),
    enforce: bool = False,
) -> DataFrame:
    """Count the nulls in each of ``columns``, grouped by ``per``, in a single scan."""
    null_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("null_rows"),
        )
        for name in columns
    ]
    report_df = (
        df.groupBy(*per)
        .agg(F.count("*").alias("row_count"), F.array(*null_counts).alias("counts"))
        .select(*per, "row_count", F.inline("counts"))
        .select(
            *per,
            "column_name",
            "row_count",
            "null_rows",
            F.expr("null_rows = 0 AS passed"),
        )
    )
    if enforce:
        raise_on_violations(
            report_df.filter("NOT passed"), "required columns hold nulls"
        )
    return report_df


def check_unique(
    df: DataFrame,
    key_columns: Sequence[str],
    *,
    per: Sequence[str] = (),
    ignore: Sequence[str] = (),
    enforce: bool = False,
) -> DataFrame:
    """Count duplicate keys, and those with conflicting rows, grouped by ``per``.

    Rows with a null key column are excluded. Rows conflict when they differ in any column not in
    ``ignore``, using null-safe equality. Comparing the minimum and maximum row hash detects
    conflicts without collecting each key's rows.
    """
    value_columns = [
        name for name in df.columns if name not in {*key_columns, *per, *ignore}
    ]
    # xxhash64 skips null inputs, so add null flags to distinguish (null, x) from (x, null).
    row_hash = F.xxhash64(F.lit(0), *value_columns, *map(F.isnull, value_columns))
    rows_per_key = F.col("copies")
    report_df = (
        df.groupBy(*key_columns, *per)
        .agg(
            F.count_if(all_not_null(key_columns)).alias("copies"),
            (F.min(row_hash) != F.max(row_hash)).alias("disagree"),
        )
        .groupBy(*per)
        .agg(
            F.count_if(rows_per_key > 0).alias("distinct_keys"),
            F.count_if(rows_per_key > 1).alias("repeated_keys"),
            F.zeroifnull(F.sum(F.when(rows_per_key > 1, rows_per_key - 1))).alias(
                "surplus_rows"
            ),
            F.count_if((rows_per_key > 1) & F.col("disagree")).alias(
                "conflicting_keys"
            ),
        )
        .withColumn("passed", F.col("repeated_keys") == 0)
    )
    if enforce:
        raise_on_violations(
            report_df.filter("NOT passed"), f"the key {list(key_columns)} repeats"
        )
    return report_df


def check_foreign_key(
    relationship: ForeignKeyRelationship,
    *,
    time: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Report each child key absent from the parent as ``missing_id``. Null keys are allowed.

    If ``time`` names a column in both tables, the key must appear in the parent no later than the
    child references it. The report then also shows when the key was first referenced while missing
    and when it arrived in the parent.
    """
    child_df, parent_df, key = relationship
    references_df = (
        child_df.filter(F.isnotnull(key))
        .groupBy(key, *([time] if time else []))
        .count()
    )
    child_row_count = F.sum("count").alias("child_rows")
    if time is None:
        report_df = (
            references_df.join(parent_df.select(key), key, "left_anti")
            .groupBy(key)
            .agg(child_row_count)
        )
    else:
        resolved_column = f"resolved_{time}"
        report_df = (
            references_df.join(
                parent_df.groupBy(key).agg(F.min(time).alias(resolved_column)),
                key,
                "left",
            )
            .filter(F.isnull(resolved_column) | (F.col(resolved_column) > F.col(time)))
            .groupBy(key)
            .agg(
                child_row_count,
                F.min(time).alias(f"first_{time}"),
                F.min(resolved_column).alias(resolved_column),
            )
        )
    report_df = report_df.withColumnRenamed(key, "missing_id")
    if enforce:
        raise_on_violations(report_df, f"values of {key} have no parent")
    return report_df


def count_orphans(
    relationships: Mapping[str, ForeignKeyRelationship],
    shuffled_hashes: Collection[str] = (),
) -> DataFrame:
    """Count, per named relationship, the child rows whose key is null or absent from the parent.

    Hot keys are pre-aggregated before the shuffle, and tables bucketed by the key need no shuffle.

    Args:
        shuffled_hashes: names of the relationships whose keys are hashes and do need a shuffle.
            These keys are compacted to half their length first, which does not affect the counts.
    """

    def count_children_per_key(
        name: str, child_df: DataFrame, parent_df: DataFrame, key: str
    ) -> DataFrame:
        key_string = F.col(key).cast("string")
        join_key = (
            compact_hash(key_string) if name in shuffled_hashes else key_string
        ).alias("key")
        child_counts_df = (
            child_df.select(join_key).groupBy("key").agg(F.count("*").alias("children"))
        )
        parent_keys_df = (
            parent_df.select(join_key).distinct().withColumn("is_held", F.lit(True))
        )
        return child_counts_df.join(parent_keys_df, "key", "left")

    return aggregate_per_table(
        {
            name: count_children_per_key(name, *relationship)
            for name, relationship in relationships.items()
        },
        "check_name",
        F.expr("zeroifnull(sum(children)) AS child_rows"),
        F.expr(
            "zeroifnull(sum(children) FILTER (WHERE is_held IS NULL)) AS orphan_rows"
        ),
        F.expr("count(key) FILTER (WHERE is_held IS NULL) AS orphan_keys"),
    ).withColumn("is_issue", F.col("orphan_rows") > 0)
