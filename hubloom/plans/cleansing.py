"""Cleansing layer: drop staged rows with a null in a required column before the vault load.

No trimming, deduplication or range checks are applied, and empty strings are not treated as null.
"""

from collections.abc import Collection, Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubloom.advertising.facts import Facts
from hubloom.advertising.feeds import DIMENSION_FEEDS, DIMENSIONS_BY_FACT, FEEDS
from hubloom.operators import constraints
from hubloom.operators.rows import all_not_null, union_all
from hubloom.runtime import run_in_parallel
from hubloom.schema import Feed
from hubloom.sources.tables import replace_table


class Rule(StrEnum):
    """Optional data quality rules for a load. Violations are tolerated unless a rule is enabled.

    Attributes:
        COMPLETE: required columns contain no nulls.
        UNIQUE: business keys are unique within each dimension snapshot.
        LISTED: every foreign key in a fact exists in its dimension as of the fact's load time.
    """

    COMPLETE = "complete"
    UNIQUE = "unique"
    LISTED = "listed"


def enforce_rules(
    fact_views: Facts, rules: Collection[Rule], feeds: Sequence[Feed] = FEEDS
) -> None:
    """Raise :class:`ConstraintError` if the staged feeds violate any of the rules."""
    for feed in feeds:
        staged_df = fact_views.staged(feed)
        if Rule.COMPLETE in rules:
            constraints.check_not_null(staged_df, feed.essential, enforce=True)
        if Rule.UNIQUE in rules and feed in DIMENSION_FEEDS:
            constraints.check_unique(
                staged_df, feed.business_key, per=["load_ts"], enforce=True
            )
        if Rule.LISTED in rules:
            for dimension in DIMENSIONS_BY_FACT.get(feed, ()):
                relationship = fact_views.relationship(feed, dimension)
                constraints.check_foreign_key(
                    relationship, time="load_ts", enforce=True
                )


def load_cleansed(
    spark: SparkSession,
    staging_path: str,
    cleansed_path: str,
    feeds: Sequence[Feed] = FEEDS,
    *,
    rules: Collection[Rule] = (),
) -> DataFrame:
    """Overwrite the cleansed tables with the staged rows that have no null required columns.

    Args:
        rules: quality rules to enforce. A violation raises before any table is written.

    Returns:
        Per ``table_name`` and ``load_ts``: ``staged_rows``, ``cleansed_rows`` and ``dropped_rows``.
    """
    fact_views = Facts(spark, staging_path)
    enforce_rules(fact_views, rules, feeds)

    def cleanse_feed(feed: Feed) -> DataFrame:
        cleansed_df = replace_table(
            fact_views.cleansed(feed), cleansed_path, feed.table
        )
        table_name_expr = f"'{feed.table}' AS table_name"
        staged_df = fact_views.staged(feed).selectExpr(
            table_name_expr, "load_ts", "false AS is_stored"
        )
        return staged_df.union(
            cleansed_df.selectExpr(table_name_expr, "load_ts", "true")
        )

    return (
        union_all(run_in_parallel(spark, cleanse_feed, feeds))
        .groupBy("table_name", "load_ts")
        .agg(
            F.expr("count_if(NOT is_stored) AS staged_rows"),
            F.expr("count_if(is_stored) AS cleansed_rows"),
        )
        .withColumn("dropped_rows", F.expr("staged_rows - cleansed_rows"))
    )


def find_incomplete_rows(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Return rows with null required columns, adding those column names as ``missing_columns``."""
    missing_names = (F.when(F.isnull(name), name) for name in feed.essential)
    return staged_df.filter(~all_not_null(feed.essential)).withColumn(
        "missing_columns", F.concat_ws(",", *missing_names)
    )


def quarantine_incomplete(
    spark: SparkSession,
    staging_path: str,
    quarantine_path: str,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Write incomplete rows to one quarantine table per feed and report their missing columns."""

    def quarantine_feed(feed: Feed) -> DataFrame:
        incomplete_df = find_incomplete_rows(
            Facts(spark, staging_path).staged(feed), feed
        )
        return replace_table(incomplete_df, quarantine_path, feed.table).selectExpr(
            f"'{feed.table}' AS table_name", "load_id", "load_ts", "missing_columns"
        )

    return union_all(run_in_parallel(spark, quarantine_feed, feeds))
