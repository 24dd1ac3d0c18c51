"""Examples of reading files and of creating, overwriting and appending to tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubloom.advertising.facts import Facts
from hubloom.advertising.feeds import ACTIONS, FEEDS, SHOWS, USERS
from hubloom.functions.csv_text import parse_header
from hubloom.functions.times import timestamp_array_literal
from hubloom.operators.fields import text_column
from hubloom.operators.rows import union_all
from hubloom.plans import staging
from hubloom.plans.warehouse import Warehouse
from hubloom.runtime import run_in_parallel, new_scratch_path
from hubloom.sources.archives import (
    DELIVERY_TIME,
    read_archived_lines,
    unpack_lines,
    with_archived_line_numbers,
)
from hubloom.sources.deliveries import IS_RECORD, Delivery
from hubloom.sources.loads import split_by_load
from hubloom.sources.tables import append_rows, create_table, read_table, replace_table
from hubloom.streaming.publishing import parse_tagged_records
from hubloom.vault.checks import count_rows


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the impression files as raw string columns, mapped by each file's header."""
    lines = read_archived_lines(spark, data_dir)
    delivery = Delivery.from_folder(spark, unpack_lines(lines))
    layouts = staging.resolve_header_layouts(delivery.blocks, SHOWS)
    records = staging.with_feed_columns(delivery.records(layouts), SHOWS)
    raw_cols = (F.col(text_column(field)).alias(field.name) for field in SHOWS.fields)
    return with_archived_line_numbers(records, lines).select(
        "folder", "line_no", *raw_cols
    )


def csv_dir_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CSV record as JSON with its source tag, including those of unknown feeds."""
    lines = read_archived_lines(spark, data_dir)
    records = parse_tagged_records(Delivery.from_folder(spark, unpack_lines(lines)))
    return with_archived_line_numbers(records, lines).select(
        "folder", "source", "line_no", F.to_json("fields").alias("record")
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feed file's header names to column names, or to null if unrecognized."""
    delivery = Delivery.from_lines(read_archived_lines(spark, data_dir))
    header_names = parse_header(F.col("header_text"), staging.SEPARATOR)
    mapping = F.inline(F.arrays_zip(header_names, "layout")).alias(
        "header_name", "column_name"
    )
    layouts = union_all(
        staging.resolve_header_layouts(delivery.files, feed) for feed in FEEDS
    )
    return layouts.select("folder", "file_name", mapping)


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load ID, load timestamp and source location of each accepted impression record."""
    delivery = Delivery.from_lines(read_archived_lines(spark, data_dir))
    validated = staging.validate_delivery_lines(delivery, SHOWS)
    accepted = staging.get_accepted_blocks(
        delivery, staging.find_invalid_lines(validated)
    )
    records = delivery.join_blocks(validated.filter(IS_RECORD), accepted)
    staged = staging.with_audit_columns(records, SHOWS, DELIVERY_TIME)
    return staged.select("load_id", "load_ts", "folder", "line_no")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the load ID and business key of each staged impression, pruning the other columns."""
    return Facts(spark, data_dir).staged(SHOWS).select("load_id", *SHOWS.business_key)


def overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with each user snapshot in order, leaving only the latest snapshot."""
    snapshots = Facts(spark, data_dir).staged(USERS)
    layer = new_scratch_path(spark, "layer")
    create_table(spark, layer, USERS.table, USERS.schema)
    for snapshot in split_by_load(snapshots).values():
        replace_table(snapshot, layer, USERS.table)
    return read_table(spark, layer, USERS.table, USERS.schema)


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each load of actions to a table and return stored and reported row counts per load."""
    actions = Facts(spark, data_dir).staged(ACTIONS)
    layer = new_scratch_path(spark, "layer")
    create_table(spark, layer, ACTIONS.table, ACTIONS.schema)
    loads = split_by_load(actions)
    append_counts = [append_rows(df, layer, ACTIONS.table) for df in loads.values()]
    reported = F.map_from_arrays(
        timestamp_array_literal(loads), F.lit(append_counts).cast("array<bigint>")
    )
    stored = read_table(spark, layer, ACTIONS.table, ACTIONS.schema)
    counts = stored.groupBy("load_ts").agg(F.count("*").alias("stored_rows"))
    return counts.withColumn("reported_rows", reported[F.col("load_ts")])


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the 29 warehouse tables, load the feeds into staging and count each table's rows."""
    facts = Facts(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.create_tables()
    run_in_parallel(
        spark, lambda f: append_rows(facts.staged(f), warehouse.staging, f.table), FEEDS
    )
    return count_rows(warehouse.tables())
