"""Combining, filtering and deduplicating rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    left_df = union_all(dfs[:middle])
    right_df = union_all(dfs[middle:])
    return left_df.unionByName(right_df, allowMissingColumns=True)


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name and remove duplicate rows."""
    return union_all(dfs).distinct()


def _union_with_table_index(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames tagged with ``table_no``, adding a null row each so empty ones appear."""
    single_row_df = dfs[0].sparkSession.range(0, 1, 1, 1)
    placeholders_df = single_row_df.select(
        F.explode(F.lit(list(range(len(dfs))))).alias("table_no")
    )
    indexed_dfs = (
        df.withColumn("table_no", F.lit(index)) for index, df in enumerate(dfs)
    )
    return union_all([*indexed_dfs, placeholders_df])


def aggregate_per_table(
    tables: Mapping[str, DataFrame], label_column: str, *aggregates: Column
) -> DataFrame:
    """Compute one row per table, including empty tables, in a single aggregation.

    The table name is returned in ``label_column``. The aggregates must ignore all-null rows.
    """
    aggregated_df = (
        _union_with_table_index(list(tables.values()))
        .groupBy("table_no")
        .agg(*aggregates)
    )
    table_name = F.lit(list(tables))[F.col("table_no")]
    return aggregated_df.select(
        table_name.alias(label_column), *aggregated_df.columns[1:]
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, *extra_columns: str
) -> DataFrame:
    """Select and cast the schema's columns in order, followed by ``extra_columns`` unchanged."""
    cast_exprs = (
        f"CAST(`{field.name}` AS {field.dataType.simpleString()})" for field in schema
    )
    return df.selectExpr(*cast_exprs, *extra_columns)


def all_not_null(columns: Iterable[str]) -> Column:
    """Build a predicate that is true when all of the columns are non-null.

    Unlike ``dropna``, it can be pushed down to a Parquet scan.
    """
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(all_not_null(columns))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark applies the window group limit both before and after the shuffle, so a hot key shuffles
    only one row per task. Listing the most selective key column first makes the sorts cheaper.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def filter_new_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``."""
    return df.join(existing_df.select(*keys), list(keys), "left_anti")


def distinct_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows not in ``existing_df``, using a single aggregation and no sort."""
    incoming_df = df.withColumn("_stored", F.lit(False))
    return (
        incoming_df.union(existing_df.select(*df.columns, F.lit(True)))
        .groupBy(*df.columns)
        .agg(F.bool_or("_stored").alias("_stored"))
        .filter("NOT _stored")
        .drop("_stored")
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive columns, such as parsed JSON or CSV, without predicate pushdown.

    The optimizer pushes an ordinary filter below the projections, duplicating the parsing for
    every reference to a parsed column. A generator (``explode``) is not pushed down.
    """
    filter_generator = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.withColumn("_kept", filter_generator).drop("_kept")
