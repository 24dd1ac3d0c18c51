"""Decoding of topic messages. All functions work on both streaming and batch DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubloom.functions.json_text import is_json, parse_object, repair_parsed_fields
from hubloom.operators.fields import with_typed_fields
from hubloom.operators.rows import all_not_null, filter_without_pushdown
from hubloom.schema import Feed

SOURCE_FIELD = "_source"
UNKNOWN_SOURCE = "unknown"


def field_text(name: str) -> Column:
    """Return the string value of a decoded message's field, or null if it is missing."""
    return F.try_element_at("fields", F.lit(name))


def decode(messages: DataFrame) -> DataFrame:
    """Add a ``fields`` string map, which includes the source tag, and a ``source`` column.

    Both are null if the message is not a JSON object. Untagged objects get the source ``unknown``.
    """
    value = F.col("msg_value")
    source_tag = field_text(SOURCE_FIELD)
    source = F.when(source_tag != "", source_tag).when(
        F.isnotnull("fields"), UNKNOWN_SOURCE
    )
    return (
        messages.withColumn("fields", parse_object(value))
        .withColumn("fields", repair_parsed_fields(F.col("fields"), value))
        .withColumn("source", source)
    )


def parse_feed_rows(
    messages: DataFrame, feed: Feed, needed: Sequence[str] | None = None
) -> DataFrame:
    """Parse a feed's messages into typed rows, dropping rows with a null ``needed`` column.

    ``needed`` defaults to ``feed.essential``.
    """
    # The source tag appears either literally or JSON-escaped, so this cheap prefilter avoids
    # parsing most messages from other feeds.
    value = F.col("msg_value")
    candidates = messages.filter(value.contains(feed.stem) | value.contains("\\"))
    feed_messages = filter_without_pushdown(
        decode(candidates), F.col("source") == feed.stem
    )
    raw_values = F.array(*(field_text(field.header) for field in feed.fields))
    typed_df = with_typed_fields(feed_messages, feed.fields, raw_values)
    valid_df = filter_without_pushdown(typed_df, all_not_null(needed or feed.essential))
    return valid_df.select("partition_id", "msg_offset", "sent_ts", *feed.columns)


def find_unroutable_messages(messages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the messages that match none of the feeds, unchanged except for a new ``reason``."""
    value = F.col("msg_value")
    source_tag = field_text(SOURCE_FIELD)
    reason = (
        F.when(value.isNull() | (F.trim(value) == ""), "empty")
        .when(
            F.isnull("fields"),
            F.when(is_json(value), "not_object").otherwise("malformed"),
        )
        .when(source_tag.isNull() | (source_tag == ""), "no_source")
        .when(~source_tag.isin([feed.stem for feed in feeds]), "foreign_source")
    )
    classified_df = decode(messages).select(*messages.columns, reason.alias("reason"))
    return filter_without_pushdown(classified_df, F.isnotnull("reason"))
