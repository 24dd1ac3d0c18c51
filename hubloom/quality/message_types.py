"""Validate the topic's untyped fields against their declared types and lengths."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubloom.functions.parsing import null_if_missing
from hubloom.operators.constraints import raise_on_violations
from hubloom.schema import Feed, FeedField
from hubloom.streaming.messages import decode


def check_types(
    messages_df: DataFrame, feeds: Sequence[Feed], *, enforce: bool = False
) -> DataFrame:
    """Count the missing, unparseable, too-long and valid values per feed and field.

    Each message is exploded into one row per declared field of its feed, so a single scan covers
    all feeds. With ``enforce``, raise if any value is unparseable or too long.
    """
    parsers = list(
        dict.fromkeys(f.parse for feed in feeds for f in feed.fields if f.parse)
    )
    text = F.col("text")
    parse_failures = (
        F.when(F.col("parser") == i, parse(text).isNull())
        for i, parse in enumerate(parsers)
    )
    report_df = (
        decode(messages_df)
        .select("source", "fields", F.inline(_lookup_declared_fields(feeds, parsers)))
        .withColumn("text", F.try_element_at("fields", "header"))
        .withColumn("text", null_if_missing(text))
        .groupBy(F.col("source").alias("feed"), "column_name")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(text.isNull()).alias("missing"),
            F.count_if(
                text.isNotNull() & F.coalesce(*parse_failures, F.lit(False))
            ).alias("unreadable"),
            F.count_if(F.length(text) > F.col("length_limit")).alias("too_long"),
            F.max(F.length(text)).alias("max_length"),
        )
        .withColumn("valid", F.expr("messages - missing - unreadable - too_long"))
        .selectExpr("* EXCEPT (max_length)", "max_length")
    )
    if enforce:
        raise_on_violations(
            report_df.filter("unreadable + too_long > 0"),
            "values do not fit their types",
        )
    return report_df


def _lookup_declared_fields(
    feeds: Sequence[Feed], parsers: list[Callable[[Column], Column]]
) -> Column:
    """Return the field definitions for a message's feed, or null if its source is unknown."""

    def build_field_struct(field: FeedField) -> Column:
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.header).alias("header"),
            F.lit(parsers.index(field.parse) if field.parse else None)
            .cast("int")
            .alias("parser"),
            F.lit(field.max_length).cast("int").alias("length_limit"),
        )

    feed_names = F.lit([feed.stem for feed in feeds])
    field_definitions = F.array(
        *(F.array(*map(build_field_struct, feed.fields)) for feed in feeds)
    )
    return F.try_element_at(F.map_from_arrays(feed_names, field_definitions), "source")
