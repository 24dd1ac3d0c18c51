"""Publishing of CSV records as keyed JSON messages."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubloom.functions.csv_text import parse_header, split_fields, unquote
from hubloom.functions.json_text import map_literal
from hubloom.schema import Feed
from hubloom.sources.deliveries import FILE_KEY, Delivery
from hubloom.sources.topics import Topic
from hubloom.streaming.messages import SOURCE_FIELD

logger = logging.getLogger(__name__)

_EXTENSION = ".csv"


def _filter_csv_blocks(delivery: Delivery) -> DataFrame:
    return delivery.blocks.filter(F.col("file_name").endswith(_EXTENSION))


def _expand_header_names(header: Column, feeds: Sequence[Feed]) -> Column:
    """Replace the short column names in a feed file's header with their full names."""
    full_names = {
        f"{feed.file_name}/{field.plain_header}": field.header
        for feed in feeds
        for field in feed.fields
    }
    full_name_map = map_literal(full_names, "map<string,string>")

    def expand_name(name: Column) -> Column:
        return F.coalesce(
            F.try_element_at(full_name_map, F.concat_ws("/", "file_name", name)), name
        )

    return F.transform(header, expand_name)


def parse_tagged_records(
    delivery: Delivery, separator: str = ";", feeds: Sequence[Feed] = ()
) -> DataFrame:
    """Parse each CSV record into a ``fields`` map keyed by the column names in its file's header.

    ``source`` is the file name without its extension. Values are unquoted but otherwise unchanged.
    Missing trailing fields are null, extra fields are dropped, and a duplicate column name keeps
    its last value. For files of ``feeds``, short column names are expanded to the full names that
    messages require.
    """
    last_index_sql = "int(size(header) - array_position(reverse(header), name))"
    blocks = (
        _filter_csv_blocks(delivery)
        .withColumn(
            "source", F.expr(f"left(file_name, length(file_name) - {len(_EXTENSION)})")
        )
        .withColumn(
            "header",
            _expand_header_names(parse_header(F.col("header_text"), separator), feeds),
        )
        .withColumn("names", F.array_remove(F.array_distinct("header"), SOURCE_FIELD))
        .withColumn("places", F.expr(f"transform(names, name -> {last_index_sql})"))
    )
    values = F.transform("places", lambda index: unquote(F.get("cells", index)))
    return (
        delivery.records(blocks)
        .withColumn("cells", split_fields(F.col("line_text"), separator))
        # Referencing `cells` twice stops Spark from re-splitting the line for every field.
        .withColumn(
            "fields", F.when(F.isnotnull("cells"), F.map_from_arrays("names", values))
        )
        .select(*FILE_KEY, "line_no", "source", "fields")
    )


def to_messages(records: DataFrame) -> DataFrame:
    """Convert records to messages keyed and tagged by source, with file and line in the headers."""
    source_tag = F.create_map(F.lit(SOURCE_FIELD), F.col("source"))
    return records.select(
        F.col("source").alias("msg_key"),
        F.to_json(F.map_concat("fields", source_tag)).alias("msg_value"),
        F.expr(
            "map('folder', folder, 'file_name', file_name, 'line_no', string(line_no)) headers"
        ),
    )


def publish_files(
    spark: SparkSession,
    input_dir: str,
    topic: Topic,
    separator: str = ";",
    feeds: Sequence[Feed] = (),
) -> DataFrame:
    """Publish the CSV records under ``input_dir`` and return the ``messages`` count per file.

    See :func:`parse_tagged_records` for the parsing rules.
    """
    delivery = Delivery.from_folder(spark, input_dir)
    topic.publish(to_messages(parse_tagged_records(delivery, separator, feeds)))
    report = (
        _filter_csv_blocks(delivery)
        .filter("is_first")
        .selectExpr(*FILE_KEY, "records AS messages")
    )
    totals = report.agg(F.zeroifnull(F.sum("messages")), F.count("*")).first()
    logger.info("published %d messages from %d files", *totals)
    return report
