"""Read directories of text files as numbered lines, along with each file's header.

A delivery contains either one directory per sender or just files::

    <root>/<folder>/<file>

A file too large for a single write may instead be a directory of chunks, ordered by name, with the
header in the first chunk::

    <root>/folder=<folder>/file_name=<file>/part-*

Files are read in splits like any Spark input. Line numbers and headers come from a small index
with one row per split, so no file is limited to a single task and no lines are shuffled.
"""

import re

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from hubloom.functions.csv_text import has_unclosed_quote
from hubloom.operators.skew import salted_join
from hubloom.runtime import materialize, clone_session
from hubloom.sources import files

FILE_KEY = ["folder", "file_name"]
BLOCK_KEY = ["block", "piece", *FILE_KEY]

_LINES_PER_BLOCK = 1_000_000
_BROADCAST_BYTES = 64 * 2**20
_INDEX_ROW_BYTES = 512

# Matches numbered lines that are data records. Null-safe, as line_text may be null after parsing.
IS_RECORD = "line_no > header_line_no AND NOT line_text <=> ''"

# The default open cost of 4 MB per file lets many small files inflate the split size of large ones.
_EVEN_SPLITS = {"spark.sql.files.openCostInBytes": "128k"}


class Delivery:
    """The lines of a set of text files, indexed by block.

    Attributes:
        blocks: the index, with one row per block of consecutive lines. Each row also has file-level
            metadata: ``folder``, ``file_name``, ``header_text``, ``header_line_no``,
            ``last_line_no`` and ``records``, the number of non-empty lines after the header.
        files: the index row of each file's first block. Empty files are not listed.
    """

    def __init__(self, lines_df: DataFrame, positions_are_line_numbers: bool):
        self.blocks, self._index_is_small = _stored(
            _build_block_index(lines_df, positions_are_line_numbers)
        )
        self.files = self.blocks.filter("is_first")
        self._lines = lines_df

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "Delivery":
        """Read every file under ``root``, materializing the lines to keep their order stable."""
        lines_df = materialize(Inbox(spark, root).lines(), "lines", spark)
        return cls(lines_df, positions_are_line_numbers=False)

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> "Delivery":
        """Build a delivery from ``folder``, ``file_name``, ``line_no`` and ``line_text`` rows."""
        block_lines_df = lines_df.selectExpr(
            f"line_no div {_LINES_PER_BLOCK} AS block",
            "'' AS piece",
            *FILE_KEY,
            "line_no AS position",
            "line_text",
        )
        return cls(block_lines_df, positions_are_line_numbers=True)

    def join_blocks(self, rows: DataFrame, blocks_df: DataFrame) -> DataFrame:
        """Join lines to a subset of :attr:`blocks`. Keying on block avoids skew on large files."""
        return rows.join(
            F.broadcast(blocks_df) if self._index_is_small else blocks_df, BLOCK_KEY
        )

    def lines(self, blocks_df: DataFrame) -> DataFrame:
        """Return the lines in a subset of :attr:`blocks`, with their ``line_no``.

        Each line also gets its block's columns, so values that depend only on the header can be
        computed once per block.
        """
        joined_df = self.join_blocks(self._lines, blocks_df)
        return joined_df.withColumn("line_no", F.expr("position + shift"))

    def records(self, blocks_df: DataFrame) -> DataFrame:
        """Return :meth:`lines` without headers and empty lines."""
        return self.lines(blocks_df).filter(IS_RECORD)


class Inbox:
    """Reads a delivery's files in place, without copying them.

    Args:
        multiline_separator: if given, files are treated as CSV with this separator, quoted fields
            may contain line breaks, and each "line" is a full record. Record boundaries can only be
            found from the start of a file, so each file is then processed by a single task.
    """

    def __init__(
        self, spark: SparkSession, root: str, multiline_separator: str | None = None
    ):
        read_session = clone_session(spark, _EVEN_SPLITS)
        names = files.list_names(spark, root, hidden=True)
        self._separator = multiline_separator
        if any(name.startswith("folder=") for name in names):
            self._text = _read_file_chunks(read_session, root)
        else:
            # Spark skips directories that start with an underscore unless they are passed explicitly.
            hidden_names = (
                name for name in names if name.startswith("_") and name != "_temporary"
            )
            paths = [root, *(f"{root}/{re.escape(name)}" for name in hidden_names)]
            text_df = read_session.read.text(
                paths, lineSep="\n", recursiveFileLookup=True
            )
            self._text = _with_file_names(text_df, root)

    def lines(self, file_name: str | None = None) -> DataFrame:
        """Return ``line_text`` and its ``position`` for all files, or those named ``file_name``.

        Positions give the line order and are consecutive within a block, but vary between reads.
        """
        text_df = (
            self._text.filter(F.col("file_name") == file_name)
            if file_name
            else self._text
        )
        lines_df = text_df.withColumn("position", F.monotonically_increasing_id())
        if self._separator:
            lines_df = _merge_multiline_records(lines_df, self._separator)
        strip_cr_sql = (
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
        )
        return lines_df.selectExpr(
            *BLOCK_KEY, "position", f"{strip_cr_sql} AS line_text"
        )


class FileHeaders:
    """The header line of each file in an inbox.

    Attributes:
        files: one row per file, with ``folder``, ``file_name`` and ``header_text``.
    """

    def __init__(self, spark: SparkSession, inbox: Inbox):
        first_line = F.expr("min_by(line_text, struct(piece, position)) AS header_text")
        headers_df = (
            inbox.lines().filter("block = 0").groupBy(*FILE_KEY).agg(first_line)
        )
        self.files, self._are_small = _stored(headers_df, spark)

    def join(self, lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        """Join lines to a subset of :attr:`files`, using a broadcast or salted join."""
        if self._are_small:
            return lines_df.join(F.broadcast(headers_df), FILE_KEY)
        return salted_join(lines_df, headers_df, FILE_KEY, spread_by="block")


def _stored(
    index_df: DataFrame, read_session: SparkSession | None = None
) -> tuple[DataFrame, bool]:
    """Materialize an index with ``header_text``; return it and whether it can be broadcast."""
    observation = Observation()
    row_bytes_sql = f"zeroifnull(octet_length(header_text)) + {_INDEX_ROW_BYTES}"
    materialized_df = materialize(
        index_df.observe(observation, F.expr(f"sum({row_bytes_sql}) AS bytes")),
        "index",
        read_session,
    )
    return materialized_df, (observation.get["bytes"] or 0) <= _BROADCAST_BYTES


def _build_block_index(
    lines_df: DataFrame, positions_are_line_numbers: bool
) -> DataFrame:
    """Return each block's position-to-line-number offset (``shift``) and its file's statistics."""
    block_window = Window.partitionBy(*FILE_KEY).orderBy("piece", "block")
    file_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    line_offset = F.sum("lines").over(block_window) - F.col("last")
    block_columns = {
        "shift": F.lit(0) if positions_are_line_numbers else line_offset,
        "is_first": F.row_number().over(block_window) == 1,
    }
    file_stats = {
        "header_text": F.first("first_text"),
        "header_line_no": F.min(F.expr("first + shift")),
        "last_line_no": F.max(F.expr("last + shift")),
        "records": F.sum(
            F.expr("filled_lines - int(is_first AND NOT first_text <=> '')")
        ),
    }
    return (
        lines_df.groupBy(*BLOCK_KEY)
        .agg(
            F.expr("min(position) AS first"),
            F.expr("max(position) AS last"),
            F.expr("min_by(line_text, position) AS first_text"),
            F.expr("count(*) AS lines"),
            F.expr("count_if(NOT line_text <=> '') AS filled_lines"),
        )
        .withColumns(block_columns)
        .withColumns(
            {name: stat.over(file_window) for name, stat in file_stats.items()}
        )
        .select(*BLOCK_KEY, *block_columns, *file_stats)
    )


def _read_file_chunks(spark: SparkSession, root: str) -> DataFrame:
    text_df = spark.read.schema("value string, folder string, file_name string").text(
        root, lineSep="\n"
    )
    return text_df.selectExpr(
        "value",
        "coalesce(folder, '') AS folder",
        "coalesce(file_name, '') AS file_name",
        "_metadata.file_name AS piece",
        "_metadata.file_block_start AS block",
    )


def _merge_multiline_records(lines_df: DataFrame, separator: str) -> DataFrame:
    """Merge each line that ends inside a quoted field with the following line.

    Whether a line ends inside quotes can depend on whether it started inside them. Each line
    therefore sets, toggles or preserves the quote state, and the state after a line is the last
    value set with all later toggles applied.
    """
    line_window = Window.partitionBy(*FILE_KEY).orderBy("piece", "block", "position")
    preceding_window = line_window.rowsBetween(Window.unboundedPreceding, -1)
    open_if_outside = F.col("if_outside")
    open_if_inside = F.col("if_inside")
    base_state = F.when(
        open_if_outside == open_if_inside, open_if_inside.cast("int") - F.col("flips")
    )
    quote_state = (
        F.zeroifnull(F.last(base_state, ignorenulls=True).over(line_window))
        + F.col("flips")
    ) % 2
    record_lines = F.sort_array(
        F.collect_list(F.struct("piece", "block", "position", "value"))
    )
    return (
        lines_df.withColumn("if_outside", has_unclosed_quote(F.col("value"), separator))
        .withColumn(
            "if_inside", has_unclosed_quote(F.concat(F.lit('"'), "value"), separator)
        )
        .withColumn(
            "flips", F.count_if(open_if_outside & ~open_if_inside).over(line_window)
        )
        .withColumn("ends_record", quote_state == 0)
        .withColumn("record_no", F.count_if("ends_record").over(preceding_window))
        .groupBy(*FILE_KEY, "record_no")
        .agg(F.array_join(record_lines["value"], "\n").alias("value"))
        .selectExpr(
            *FILE_KEY, "0L AS block", "'' AS piece", "record_no AS position", "value"
        )
    )


def _with_file_names(text: DataFrame, root: str) -> DataFrame:
    path = _decode_uri_path(F.col("_metadata.file_path"))
    root_depth = files.absolute_path(text.sparkSession, root).rstrip("/").count("/")
    return text.select(
        "value",
        F.regexp_extract(path, f"(?s)^(?:/[^/]+){{{root_depth}}}/(.*)/", 1).alias(
            "folder"
        ),
        F.substring_index(path, "/", -1).alias("file_name"),
        F.lit("").alias("piece"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def _decode_uri_path(uri: Column) -> Column:
    path = F.regexp_replace(uri, "^[^:/]+:(//[^/]*)?", "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
