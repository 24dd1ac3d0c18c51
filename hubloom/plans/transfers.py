"""Import and export tables between the warehouse and a SQL database."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, TimestampType

from hubloom.advertising.feeds import FEEDS
from hubloom.functions.times import to_timestamp_ntz_utc
from hubloom.schema import Feed
from hubloom.sources.databases import Database
from hubloom.sources.tables import replace_table
from hubloom.vault.reader import VaultReader


def import_feeds(
    spark: SparkSession,
    database: Database,
    schema: str,
    layer_dir: str,
    feeds: Sequence[Feed] = FEEDS,
) -> None:
    """Overwrite a staging or cleansed layer with the database tables of the same names.

    Tables are copied sequentially to stay within the database's connection limit.
    """
    for feed in feeds:
        source_df = database.read(spark, f"{schema}.{feed.table}")
        replace_table(conform_to_feed(source_df, feed), layer_dir, feed.table)


def conform_to_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast to the feed's schema, accepting file header names and time-zone-aware timestamps."""
    renamed_df = df.withColumnsRenamed(
        {field.plain_header: field.name for field in feed.fields}
    )

    def cast_column(target_field: StructField) -> Column:
        column = renamed_df[target_field.name]
        if isinstance(renamed_df.schema[target_field.name].dataType, TimestampType):
            column = to_timestamp_ntz_utc(column)
        return column.cast(target_field.dataType).alias(target_field.name)

    return renamed_df.select(*map(cast_column, feed.schema))


def export_vault(
    vault: VaultReader,
    database: Database,
    schema: str,
    tables: Iterable[str] | None = None,
) -> None:
    """Export vault tables (all by default) to a database for dashboards, overwriting old copies."""
    for name in tables or vault.model.reported_names:
        database.replace(vault.table(name), f"{schema}.{name}")
