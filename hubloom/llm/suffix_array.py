"""A generalized suffix array over symbol sequences, with its LCP array and LCP intervals.

Implemented entirely with DataFrame operations. A suffix is identified by ``key`` and ``pos``, and
consists of ``remaining`` symbols at consecutive positions of the same key.
"""

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hubloom.functions.json_text import map_literal
from hubloom.runtime import materialize, get_shuffle_partitions

# ``monotonically_increasing_id`` puts the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def _window_by_position() -> WindowSpec:
    """Return a window partitioned by key and ordered by position."""
    return Window.partitionBy("key").orderBy("pos")


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort all suffixes by prefix doubling (Manber and Myers, 1993).

    Each pass ranks prefixes of twice the length by sorting on the ranks of their two halves. A
    suffix appends one prefix rank per pass to ``names`` until the prefix covers the whole suffix,
    so comparing two such arrays compares the suffixes. Fully covered sequences exit the loop early,
    so one long sequence does not force extra passes over the whole corpus.

    Args:
        symbols: ``key``, ``pos``, the bigint ``symbol``, ``remaining``, and the ``length`` of the
            whole sequence. Other columns are preserved.

    Returns:
        The input rows with ``names`` and a zero-based ``rank``. Ties are broken by position.
    """
    active = symbols.withColumn("names", F.array("symbol"))
    completed_dfs = []
    span = 1
    while True:
        second_half = F.when(
            F.col("remaining") > span, F.lead("names", span).over(_window_by_position())
        )
        halves = materialize(active.withColumn("second", second_half), "halves")
        completed_dfs.append(halves.filter(F.col("length") <= span).drop("second"))
        active = halves.filter(F.col("length") > span)
        if active.isEmpty():
            return _with_global_rank(
                reduce(DataFrame.unionByName, completed_dfs), "names", "key", "pos"
            )
        active = _append_doubled_rank(active)
        span = 2 * span


def _append_doubled_rank(halves: DataFrame) -> DataFrame:
    """Append the rank of each pair of halves to ``names``, salting the join to handle skew."""
    salt = F.pmod(F.xxhash64("key"), get_shuffle_partitions(halves.sparkSession))
    halves = halves.withColumns({"first": F.element_at("names", -1), "salt": salt})
    pair_cols = ["first", "second"]
    pair_ranks = (
        halves.filter("second IS NOT NULL")
        .select(*pair_cols, "salt")
        .distinct()
        .orderBy(*pair_cols)
        .withColumn("name", F.monotonically_increasing_id())
        .withColumn("name", F.min("name").over(Window.partitionBy(*pair_cols)))
    )
    return (
        halves.join(materialize(pair_ranks, "names"), [*pair_cols, "salt"], "left")
        .withColumn(
            "names", F.expr("if(name IS NULL, names, array_append(names, name))")
        )
        .drop(*pair_cols, "salt", "name")
    )


def _with_global_rank(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add a zero-based global ``rank``. Only partition sizes are collected to the driver."""
    sorted_df = materialize(
        df.orderBy(*sort_cols).withColumn("rank", F.monotonically_increasing_id()),
        "sorted",
    )
    partition_id = F.shiftright("rank", _ROW_BITS)
    sizes = dict(sorted(sorted_df.groupBy(partition_id).count().collect()))
    offsets = dict(zip(sizes, itertools.accumulate(sizes.values(), initial=0)))
    local_rank = F.col("rank") % (1 << _ROW_BITS)
    return sorted_df.withColumn(
        "rank", map_literal(offsets, "map<bigint,bigint>")[partition_id] + local_rank
    )


def with_lcp(suffixes: DataFrame) -> DataFrame:
    """Replace ``names`` with ``lcp``, the common prefix length with the previous suffix by rank.

    The prefix ranks that two suffixes share bound the LCP to within a factor of two. If both are
    preceded by the same symbol, the LCP is one less than at the previous position. Only the
    remaining (irreducible) values need a symbol-by-symbol comparison, which takes O(n log n) rows
    in total (Kärkkäinen, Manzini and Puglisi, 2009).

    Args:
        suffixes: a suffix array with the ``preceding`` symbol, null at the start of a sequence.
    """
    previous_suffix = F.struct("key", "pos", "names", "remaining", "preceding").alias(
        "other"
    )
    shared_levels = (
        "size(filter(names, (name, level) -> name = get(other.names, level)))"
    )
    bounds = (
        suffixes.join(
            suffixes.select(F.expr("rank + 1 AS rank"), previous_suffix), "rank", "left"
        )
        .withColumn("span", F.expr(f"shiftleft(1, {shared_levels})"))
        .selectExpr(
            "* EXCEPT (names, other, span)",
            "other.key AS other_key",
            "other.pos AS other_pos",
            "least(int(span div 2), remaining, other.remaining) AS at_least",
            "least(span - 1, remaining, other.remaining) AS at_most",
            "(preceding = other.preceding) IS NOT TRUE AS is_irreducible",
        )
    )
    bounds = materialize(bounds, "lcp")
    symbols = bounds.select("key", "pos", "symbol")
    mismatches = (
        bounds.filter("is_irreducible AND at_least < at_most")
        .withColumn("step", F.explode(F.expr("sequence(at_least, at_most - 1)")))
        .selectExpr(
            "rank", "step", "key", "pos + step AS pos", "other_key", "other_pos + step"
        )
        .toDF("rank", "step", "key", "pos", "other_key", "other_pos")
        .join(symbols, ["key", "pos"])
        .join(
            symbols.toDF("other_key", "other_pos", "other_symbol"),
            ["other_key", "other_pos"],
        )
        .filter("symbol != other_symbol")
        .groupBy("rank")
        .agg(F.min("step").alias("mismatch"))
    )
    match_end = F.expr("if(is_irreducible, pos + coalesce(mismatch, at_most), NULL)")
    return (
        bounds.join(mismatches, "rank", "left")
        .withColumn(
            "lcp",
            F.last(match_end, ignorenulls=True).over(_window_by_position())
            - F.col("pos"),
        )
        .select(*suffixes.drop("names").columns, "lcp")
    )


def find_lcp_intervals(suffixes: DataFrame, depths: Column) -> DataFrame:
    """Group suffixes into maximal rank intervals that share a prefix of ``depth`` symbols.

    Each interval holds all occurrences of one right-maximal repeat. Ranks are split into about
    sqrt(n) blocks of sqrt(n) rows, and only per-block aggregates are combined, so even a very large
    interval does not cause skew.

    Args:
        suffixes: materialized rows with ``rank`` and ``lcp``.
        depths: an array of the depths to evaluate, which must depend only on the first ``symbol``.

    Returns:
        One row per member of each non-singleton interval, with the ``repeat_length``, the number of
        ``occurrences`` and the ``origin``, which is the smallest ``(key, pos)`` in the interval.
    """
    block_cols = ["depth", "symbol", "block"]
    exploded = (
        suffixes.withColumn("depth", F.explode(depths))
        .filter("depth <= remaining")
        .withColumn("block", F.expr(f"rank div {math.isqrt(suffixes.count()) + 1}"))
        .withColumn("opener", F.expr("if(lcp < depth, rank, NULL)"))
    )
    preceding_blocks = (
        Window.partitionBy("depth", "symbol")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_starts = (
        exploded.groupBy(*block_cols)
        .agg(F.max("opener").alias("opener"))
        .select(*block_cols, F.max("opener").over(preceding_blocks).alias("carried"))
    )
    local_start = F.max("opener").over(Window.partitionBy(*block_cols).orderBy("rank"))
    members = exploded.join(carried_starts, block_cols).withColumn(
        "start", F.greatest("carried", local_start)
    )
    members = materialize(members, "intervals")

    interval_window = Window.partitionBy("depth", "start")
    repeats = (
        members.groupBy("depth", "start", "block")
        .agg(
            F.count("*").alias("occurrences"),
            F.min(F.expr("if(opener IS NULL, lcp, NULL)")).alias("repeat_length"),
            F.min(F.struct("key", "pos")).alias("origin"),
        )
        .withColumns(
            {
                "occurrences": F.sum("occurrences").over(interval_window),
                "repeat_length": F.min("repeat_length").over(interval_window),
                "origin": F.min("origin").over(interval_window),
            }
        )
        .filter("occurrences > 1")
    )
    return members.join(repeats, ["depth", "start", "block"]).select(
        *suffixes.columns, "repeat_length", "occurrences", "origin"
    )
