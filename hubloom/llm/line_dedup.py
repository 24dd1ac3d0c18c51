"""Line-level deduplication: remove repeated runs of lines using a suffix array over line ids.

The first occurrence of each run is kept. Lines are trimmed before comparison, and blank lines are
skipped. A unique line cannot be part of a repeat, so unique lines split the documents into the
sequences that are indexed. Only built-in DataFrame functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubloom.llm.corpus import Corpus
from hubloom.llm.expressions import let
from hubloom.llm.suffix_array import (
    _window_by_position,
    find_lcp_intervals,
    build_suffix_array,
    with_lcp,
)
from hubloom.operators.skew import salted_join
from hubloom.runtime import materialize

# Each additional character makes a line less likely to recur by chance by roughly this factor.
_ODDS_PER_CHARACTER = 4


@dataclass(frozen=True)
class RepeatThreshold:
    """Thresholds for removing a repeated run of lines.

    With the defaults, a boilerplate line is removed on its own, while a short line such as ``}``
    or ``Yes.`` is removed only as part of a longer run.

    Attributes:
        min_lines: Minimum number of lines for a repeated run to be removed.
        long_line: Minimum number of characters for a repeated line to be removed on its own.
        boilerplate_copies: Minimum number of occurrences for a shorter line to be removed on its
            own. Its share of all lines must also exceed the chance rate for its length: 1/4 at two
            characters, 1/16 at three, and so on. A count threshold alone would remove every
            repeated ``Yes.`` from a large corpus.
    """

    min_lines: int = 2
    long_line: int = 20
    boilerplate_copies: int = 10

    def __post_init__(self) -> None:
        if self.min_lines < 1:
            raise ValueError("a run has at least one line")


def dedup_lines(
    docs: DataFrame,
    threshold: RepeatThreshold = RepeatThreshold(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove runs of lines that meet ``threshold`` and also start earlier in the corpus.

    Occurrences are ordered by document id, then by position within the document. Blank lines are
    removed only inside a removed run. Null text is treated as empty. Each input row produces one
    output row: duplicate rows count as later occurrences, and null ids sort last. Other columns
    are ignored, and empty input gives an empty result.

    Returns:
        ``doc_id``, the remaining ``text``, ``n_lines`` and ``n_removed`` (both excluding blank
        lines), and the removed ``runs``, none of which is nested in another. Each run has its
        ``first`` and ``last`` line (0-based, excluding blank lines) and its number of
        ``occurrences`` in the corpus.
    """
    texts_df = Corpus.of(docs, id_column, text_column).texts
    runs_df = materialize(_find_duplicate_runs(texts_df, threshold), "runs")
    empty_runs = F.array().cast(runs_df.schema["runs"].dataType)
    return texts_df.join(runs_df.hint("shuffle_hash"), "key", "left").select(
        "doc_id",
        F.when(F.col("runs").isNull(), F.col("text"))
        .otherwise(_remove_duplicate_runs())
        .alias("text"),
        F.size(_non_blank_lines()).cast("long").alias("n_lines"),
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("runs", empty_runs).alias("runs"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    threshold: RepeatThreshold = RepeatThreshold(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate texts as :func:`dedup_lines` does, preserving all rows, columns and nulls."""
    corpus = Corpus.of(docs, id_column, text_column)
    return corpus.edited(
        _find_duplicate_runs(corpus.texts, threshold), _remove_duplicate_runs()
    )


def _strip_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\v\f\r"))


def _non_blank_lines() -> Column:
    return F.array_remove(F.transform(F.split("text", "\n"), _strip_line), "")


def _build_line_sequences(texts_df: DataFrame, threshold: RepeatThreshold) -> DataFrame:
    """Build the suffix array input: sequences of consecutive lines that are each duplicated."""
    lines_df = texts_df.select(
        "key", F.posexplode(_non_blank_lines()).alias("pos", "line")
    ).selectExpr(
        "key",
        "pos",
        "left(unhex(sha2(line, 256)), 16) AS digest",
        f"length(left(line, {threshold.long_line})) AS width",
    )
    lines_df = materialize(lines_df, "lines")
    count, width = F.col("count"), F.col("width")
    expected_count = lines_df.count() * F.pow(F.lit(_ODDS_PER_CHARACTER), 1 - width)
    is_boilerplate = (count >= threshold.boilerplate_copies) & (count > expected_count)
    duplicates_df = lines_df.groupBy("digest", "width").count().filter(count > 1)
    line_ids_df = duplicates_df.select(
        "digest",
        F.monotonically_increasing_id().alias("symbol"),
        ((width >= threshold.long_line) | is_boilerplate).alias("goes_alone"),
    )
    line_ids_df = materialize(line_ids_df, "ids")
    sequence_window = Window.partitionBy("key", "stretch")
    return (
        salted_join(lines_df.drop("width"), line_ids_df, ["digest"], spread_by="key")
        .withColumn(
            "stretch", F.col("pos") - F.row_number().over(_window_by_position())
        )
        .withColumns(
            {
                "length": F.count("*").over(sequence_window),
                "remaining": F.max("pos").over(sequence_window) - F.col("pos") + 1,
                "preceding": F.lag("symbol").over(sequence_window.orderBy("pos")),
            }
        )
        .drop("digest", "stretch")
    )


def _find_duplicate_runs(texts_df: DataFrame, threshold: RepeatThreshold) -> DataFrame:
    """Return the maximal duplicate ``runs`` and ``n_removed`` lines for each affected ``key``."""
    suffixes_df = materialize(
        with_lcp(build_suffix_array(_build_line_sequences(texts_df, threshold))),
        "suffixes",
    )
    min_run_length = F.when(F.col("goes_alone"), 1).otherwise(threshold.min_lines)
    depths = F.array_distinct(F.array(F.lit(threshold.min_lines), min_run_length))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("pos", F.desc("last"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_until = F.greatest(F.col("pos") - 1, F.max("last").over(preceding_window))
    return (
        find_lcp_intervals(suffixes_df, depths)
        .filter("origin != struct(key, pos)")
        .withColumn("last", F.expr("pos + repeat_length - 1"))
        .withColumn("new_lines", F.col("last") - covered_until)
        .filter("new_lines > 0")
        .groupBy("key")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(pos AS first, last, occurrences))) AS runs"
            ),
            F.sum("new_lines").alias("n_removed"),
        )
    )


def _remove_duplicate_runs() -> Column:
    """Remove the lines covered by ``runs`` from ``text``, in time linear in the text length."""

    def filter_lines(lines: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(lines) - 1)

        def get_removed_spans(non_blank_indices: Column) -> Column:
            def clip_and_expand_run(run: Column, run_index: Column) -> Column:
                first = F.greatest(run.first, F.get("runs", run_index - 1).last)
                return F.sequence(non_blank_indices[first], non_blank_indices[run.last])

            return F.transform("runs", clip_and_expand_run)

        spans = let(
            F.filter(indices, lambda i: _strip_line(lines[i]) != ""), get_removed_spans
        )
        return F.transform(
            F.array_except(indices, F.flatten(spans)), lambda i: lines[i]
        )

    return F.array_join(let(F.split("text", "\n"), filter_lines), "\n")
