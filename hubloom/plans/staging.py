"""Load CSV files into typed staging tables, accepting or rejecting each file as a whole."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hubloom.advertising.feeds import FEEDS
from hubloom.functions.csv_text import parse_header, split_fields, unquote
from hubloom.functions.json_text import map_literal
from hubloom.functions.times import instant
from hubloom.operators.constraints import raise_on_violations
from hubloom.operators.fields import (
    validation_error_literal,
    first_validation_error,
    with_typed_fields,
)
from hubloom.operators.rows import union_all, filter_new_keys, filter_without_pushdown
from hubloom.runtime import run_in_parallel, materialize, new_scratch_path
from hubloom.schema import Feed
from hubloom.sources.deliveries import (
    BLOCK_KEY,
    FILE_KEY,
    IS_RECORD,
    Delivery,
    FileHeaders,
    Inbox,
)
from hubloom.sources.tables import replace_table

logger = logging.getLogger(__name__)

SEPARATOR = ";"
REJECTS_TABLE = "staging_rejects"
REPORT_TABLE = "staging_report"

_MAX_LOGGED_FILES = 20


def load_staging(
    spark: SparkSession,
    inbox_dir: str,
    staging: str,
    load_ts: datetime,
    *,
    feeds: Sequence[Feed] = FEEDS,
    strict: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Overwrite the staging tables with the valid files under ``inbox_dir``.

    Every line is parsed once, into a single scratch table partitioned by feed, before any row is
    staged. An invalid file is rejected entirely without affecting other files; its invalid lines
    are written to the ``staging_rejects`` table.

    Args:
        strict: raise if a file is missing or invalid, leaving the staging tables unchanged.
        multiline: allow line breaks in quoted fields, which limits reads to one task per file.

    Returns:
        The persisted report, with one row per ``folder`` and ``feed``: the ``status`` (``loaded``,
        ``rejected`` or ``missing``) and the file's ``records`` and ``staged_rows`` counts.
    """
    inbox = Inbox(spark, inbox_dir, SEPARATOR if multiline else None)
    headers = FileHeaders(spark, inbox)
    scratch_path = new_scratch_path(spark, "checked")

    def parse_feed(feed: Feed) -> StructType:
        lines_df = headers.join(
            inbox.lines(feed.file_name), resolve_header_layouts(headers.files, feed)
        )
        parsed_df = validate_lines(lines_df, feed, "position")
        parsed_df.drop("file_name").write.parquet(
            f"{scratch_path}/file_name={feed.file_name}"
        )
        return parsed_df.schema

    merged_fields = {
        field.name: field
        for schema in run_in_parallel(spark, parse_feed, feeds)
        for field in schema
    }
    validated_df = spark.read.schema(StructType(list(merged_fields.values()))).parquet(
        scratch_path
    )
    delivery = Delivery(validated_df, positions_are_line_numbers=False)
    rejects_df = replace_table(
        find_invalid_lines(delivery.lines(delivery.blocks)), staging, REJECTS_TABLE
    )
    if strict:
        failed_files_df = _build_file_report(
            headers, delivery, feeds, rejects_df
        ).filter("status != 'loaded'")
        raise_on_violations(
            failed_files_df.drop("staged_rows"), "feed files are missing or faulty"
        )
    accepted_blocks_df = materialize(get_accepted_blocks(delivery, rejects_df), "index")

    def stage_feed(feed: Feed) -> DataFrame:
        records_df = delivery.records(accepted_blocks_df).filter(
            F.col("file_name") == feed.file_name
        )
        return replace_table(
            with_audit_columns(records_df, feed, load_ts), staging, feed.table
        )

    staged_dfs = run_in_parallel(spark, stage_feed, feeds)
    report_df = _build_file_report(headers, delivery, feeds, rejects_df, staged_dfs)
    report_df = replace_table(report_df, staging, REPORT_TABLE)
    _log_unloaded_files(report_df)
    return report_df


def _log_unloaded_files(report_df: DataFrame) -> None:
    status_counts = dict(report_df.groupBy("status").count().collect())
    logger.info(
        "files: %s",
        ", ".join(f"{n} {status}" for status, n in sorted(status_counts.items())),
    )
    for row in report_df.filter("status != 'loaded'").take(_MAX_LOGGED_FILES):
        logger.warning("folder %r: %s is %s", row.folder, row.feed, row.status)


def resolve_header_layouts(headers_df: DataFrame, feed: Feed) -> DataFrame:
    """Filter to a feed's files and add ``layout``, the feed column name for each header field.

    Unknown header names map to null. ``bad_header`` flags headers with unknown or duplicate
    columns, and ``places`` holds the index of each feed column in the file.

    Args:
        headers_df: rows with ``file_name`` and ``header_text`` columns.
    """
    header_to_column = {
        name: f.name for f in feed.fields for name in (f.header, f.plain_header)
    }
    column_lookup = map_literal(header_to_column, "map<string,string>")
    header_names = parse_header(F.col("header_text"), SEPARATOR)
    known_column_count = F.size(F.array_distinct(F.array_compact("layout")))
    column_indexes = (
        F.expr(f"int(array_position(layout, '{name}')) - 1") for name in feed.columns
    )
    return (
        headers_df.filter(F.col("file_name") == feed.file_name)
        .withColumn(
            "layout",
            F.transform(
                header_names, lambda name: F.try_element_at(column_lookup, name)
            ),
        )
        .withColumn("header_fields", F.size("layout"))
        .withColumns(
            {
                "bad_header": known_column_count < F.size("layout"),
                "places": F.array(*column_indexes),
            }
        )
    )


def with_feed_columns(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed columns to lines already joined with :func:`resolve_header_layouts`."""
    split_df = lines_df.withColumn("cells", split_fields(F.col("line_text"), SEPARATOR))
    ordered_cells = F.array(
        *(F.expr(f"get(cells, places[{i}])") for i in range(len(feed.fields)))
    )
    return with_typed_fields(split_df, feed.fields, F.transform(ordered_cells, unquote))


def validate_lines(lines_df: DataFrame, feed: Feed, *extra_columns: str) -> DataFrame:
    """Validate each line as both a header and a record, since it may not have a line number yet.

    ``is_sound_header`` holds the header result and ``why`` holds the record's validation error.
    Records cannot be parsed without a valid header, so they get no error in that case.
    ``line_text`` is retained only for lines that are empty or may appear in the rejects table.

    Args:
        lines_df: same as for :func:`with_feed_columns`.
        extra_columns: additional columns to include in the output.
    """
    line_text = F.col("line_text")
    bad_header = F.col("bad_header")
    surplus_error = F.when(
        F.expr("size(cells) > header_fields"),
        validation_error_literal("surplus_fields"),
    )
    return (
        with_feed_columns(lines_df, feed)
        .withColumn(
            "is_sound_header", ~bad_header & (line_text == F.col("header_text"))
        )
        .withColumn(
            "why",
            F.when(
                ~bad_header,
                surplus_error.otherwise(first_validation_error(feed.fields)),
            ),
        )
        .withColumn(
            "line_text",
            F.when(F.isnotnull("why") | bad_header | (line_text == ""), line_text),
        )
        .select(
            *BLOCK_KEY,
            *extra_columns,
            "line_text",
            "is_sound_header",
            "why",
            *feed.columns,
        )
    )


def find_invalid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines and their errors from numbered :func:`validate_lines` output."""
    is_bad_header = F.expr("line_no = header_line_no AND NOT is_sound_header")
    error = F.when(is_bad_header, validation_error_literal("bad_header")).when(
        F.expr(IS_RECORD), F.col("why")
    )
    invalid_df = filter_without_pushdown(
        validated_df.withColumn("why", error), F.isnotnull("why")
    )
    return invalid_df.select(*FILE_KEY, "line_no", "why.*", "line_text")


def validate_delivery_lines(delivery: Delivery, feed: Feed) -> DataFrame:
    """Run :func:`validate_lines` on a feed's numbered lines from a table-backed delivery."""
    lines_df = delivery.lines(resolve_header_layouts(delivery.blocks, feed))
    return validate_lines(lines_df, feed, "line_no", "header_line_no")


def get_accepted_blocks(delivery: Delivery, rejects_df: DataFrame) -> DataFrame:
    """Return the blocks of files with no rejects, with ``id_shift``, the line-number-to-ID offset.

    IDs increase by folder, then by line. Each file's ID range follows the previous file's, so rows
    are numbered without a sort and get the same IDs on every rerun.
    """
    folder_number = F.expr("try_cast(folder AS bigint)")
    folder_window = Window.partitionBy("file_name").orderBy(folder_number, "folder")
    last_id = F.sum(F.expr("if(is_first, last_line_no - header_line_no, 0)")).over(
        folder_window
    )
    accepted_df = filter_new_keys(
        delivery.blocks, rejects_df.select(*FILE_KEY).distinct(), FILE_KEY
    )
    return accepted_df.withColumn("id_shift", last_id - F.col("last_line_no"))


def with_audit_columns(
    records_df: DataFrame, feed: Feed, load_ts: datetime
) -> DataFrame:
    """Build staging rows from validated lines joined with :func:`get_accepted_blocks`."""
    return records_df.select(
        F.expr("line_no + id_shift AS load_id"),
        instant(load_ts).alias("load_ts"),
        *feed.columns,
        *FILE_KEY,
        "line_no",
    )


def _build_file_report(
    headers: FileHeaders,
    delivery: Delivery,
    feeds: Sequence[Feed],
    rejects_df: DataFrame,
    staged_dfs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Compute the load status of each feed's file in each folder, using a single aggregation."""
    feed_name = F.explode(F.lit([feed.stem for feed in feeds])).alias("feed")
    expected_df = headers.files.select("folder", feed_name)
    input_dfs = [
        expected_df.withColumn("file_name", F.expr("feed || '.csv'")),
        delivery.files.select(*FILE_KEY, "records"),
        rejects_df.selectExpr(*FILE_KEY, "true AS is_faulty", "false AS is_staged"),
        *(df.selectExpr(*FILE_KEY, "true AS is_staged") for df in staged_dfs),
    ]
    status = F.when(F.count("records") == 0, "missing").when(
        F.bool_or("is_faulty"), "rejected"
    )
    return (
        union_all(input_dfs)
        .groupBy(*FILE_KEY)
        .agg(
            F.expr("count(feed) > 0 AS is_expected"),
            status.otherwise("loaded").alias("status"),
            F.expr("zeroifnull(max(records)) AS records"),
            F.expr("count_if(is_staged) AS staged_rows"),
        )
        .filter("is_expected")
        .withColumn("feed", F.regexp_replace("file_name", r"\.csv\z", ""))
        .select("folder", "feed", "status", "records", "staged_rows")
    )
