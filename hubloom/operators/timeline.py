"""Skew-resistant running aggregates over each key's time-ordered rows.

A window partitioned by user fails when one account holds a third of all events. This module splits
each key's rows into slices by row count, however close their timestamps are. It aggregates each
slice, accumulates those partial aggregates per key, and then runs a window within each slice,
seeded with the total of the preceding slices. A task processes either one slice of a key's rows or
one row per slice.

As-of joins, range counts, row numbers and lag/lead lookups are all built on this, and none of
them needs a self-join.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubloom.functions.times import ONE_MICROSECOND, period_number, interval_literal
from hubloom.operators.rows import union_all
from hubloom.operators.skew import HotKeys
from hubloom.runtime import materialize

SLICE_ROWS = 10_000

# An aggregate function that can merge its own partial results (sum, min, max), and its input.
Measure = tuple[Callable[[str], Column], Column]


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
    *,
    slices: Column | None = None,
    hot_keys: HotKeys | None = None,
    backwards: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Add a running aggregate column for each measure, partitioned by ``keys``.

    Args:
        order_by: the columns that order the rows within a key.
        measures: the aggregates to add, by output column name. Each is null until its first value.
        slices: a slice number that is non-decreasing in ``order_by``. By default the rows are
            sorted, materialized to scratch storage and split every :data:`SLICE_ROWS` rows.
        hot_keys: if given, only these keys are sliced. Other keys need a single shuffle.
        backwards: accumulate in descending order.
        inclusive: whether to include the current row in its aggregates.
    """
    sort_direction = F.desc if backwards else F.asc
    value_cols = {name: value for name, (_, value) in measures.items()}
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in measures.items()}
    flagged_df = rows.withColumns({"_is_row": F.lit(True), **value_cols})
    is_hot = F.lit(True) if hot_keys is None else hot_keys.is_hot()
    if hot_keys is not None and not hot_keys.shards:
        slices = F.lit(0)
    if slices is None:
        sliced_df = _slice_by_row_count(flagged_df.filter(is_hot), [*keys, *order_by])
    else:
        sliced_df = flagged_df.filter(is_hot).withColumn("_slice", slices)

    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_direction("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(prior_slices_window) for name, expr in agg_exprs.items()}
        )
        .withColumn("_is_row", F.lit(False))
    )
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_is_row", *map(sort_direction, order_by))
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        union_all(
            [
                flagged_df.filter(~is_hot),
                sliced_df,
                prior_totals_df.dropna("all", subset=list(measures)),
            ]
        )
        .withColumns(
            {name: expr.over(slice_window) for name, expr in agg_exprs.items()}
        )
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )


def _slice_by_row_count(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort the rows and assign slice numbers by row count.

    The hash tiebreaker lets rows with equal timestamps span partitions, and materializing keeps
    the slice boundaries stable across reads.
    """
    sorted_df = rows.orderBy(*order_by, F.xxhash64(*rows.columns))
    slice_id = F.expr(f"monotonically_increasing_id() div {SLICE_ROWS}")
    return materialize(sorted_df.withColumn("_slice", slice_id), "slices")


def aggregate_events_as_of(
    probe_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: str,
    event_time: str,
    measures: Mapping[str, Measure],
    following: bool = False,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """For each probe row, aggregate the events with the same key at or before the probe time.

    With ``following``, aggregate the events at or after that time instead. For an as-of join, take
    the maximum of a struct whose first field is the event time. Timestamps must not be null.
    """
    value_cols = [value.alias(name) for name, (_, value) in measures.items()]
    # On equal timestamps, events must precede probe rows in the direction of accumulation.
    probe_tiebreaker = -1 if following else 1
    timeline_df = union_all(
        [
            probe_df.withColumns(
                {"_time": F.col(probe_time), "_turn": F.lit(probe_tiebreaker)}
            ),
            events_df.select(
                *keys,
                F.col(event_time).alias("_time"),
                F.expr("0 AS _turn"),
                *value_cols,
            ),
        ]
    )
    aliased_measures = {
        name: (agg_func, F.col(name)) for name, (agg_func, _) in measures.items()
    }
    order_by = ["_time", "_turn"]
    running_df = with_running_aggregates(
        timeline_df,
        keys,
        order_by,
        aliased_measures,
        hot_keys=hot_keys,
        backwards=following,
    )
    return running_df.filter("_turn != 0").drop(*order_by)


def sum_in_range(
    probe_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: str,
    event_time: str,
    before: timedelta,
    after: timedelta,
    sums: Mapping[str, Column],
    latest: Mapping[str, Column] | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """For each probe row, sum its key's events in ``[probe_time - before, probe_time + after]``.

    Each event's value is added when it enters the range and subtracted when it leaves, so the
    cost is independent of the number of events in a range. An empty range sums to zero.

    Args:
        latest: additional output columns, each the maximum of a value over all events up to the
            end of the range, including events before its start.
    """
    event_ts = F.col(event_time)
    is_entry = F.col("_enters")
    boundary_ts = F.when(is_entry, event_ts - interval_literal(after)).otherwise(
        event_ts + interval_literal(before + ONE_MICROSECOND)
    )
    boundaries_df = events_df.withColumn(
        "_enters", F.explode(F.lit([True, False]))
    ).withColumn("_edge", boundary_ts)
    measures = {
        **{
            name: (F.sum, F.when(is_entry, value).otherwise(-value))
            for name, value in sums.items()
        },
        **{name: (F.max, value) for name, value in (latest or {}).items()},
    }
    totals_df = aggregate_events_as_of(
        probe_df,
        boundaries_df,
        keys,
        probe_time=probe_time,
        event_time="_edge",
        measures=measures,
        hot_keys=hot_keys,
    )
    return totals_df.fillna(0, list(sums))


def with_adjacent_value(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    value: Column,
    *,
    following: bool = False,
    slices: Column | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the lag of ``value`` within each key, or its lead with ``following``, as column ``name``.

    See :func:`with_running_aggregates` for the other arguments.
    """
    measures = {
        name: (
            F.min if following else F.max,
            F.struct(*order_by, value.alias("_value")),
        )
    }
    adjacent_df = with_running_aggregates(
        rows,
        keys,
        order_by,
        measures,
        slices=slices,
        hot_keys=hot_keys,
        backwards=following,
        inclusive=False,
    )
    return adjacent_df.withColumn(name, F.col(name)["_value"])


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    *,
    slices: Column | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add a 1-based row number per key. See :func:`with_running_aggregates` for the arguments."""
    return with_running_aggregates(
        rows,
        keys,
        order_by,
        {name: (F.sum, F.lit(1))},
        slices=slices,
        hot_keys=hot_keys,
    )


def with_trailing_count(
    rows: DataFrame, hot_keys: HotKeys, time: str, length: timedelta, name: str
) -> DataFrame:
    """For each row, count the rows with the same key in ``[time - length, time]``.

    Non-hot keys use a single window. Their count is the difference of two running counts, because
    a sliding frame would be recomputed for every row in a burst of events.
    """
    window = Window.partitionBy(*hot_keys.keys).orderBy("_tick")
    running_count, expired_count = (
        F.count("*").over(window.rangeBetween(Window.unboundedPreceding, frame_end))
        for frame_end in (0, -(length // ONE_MICROSECOND) - 1)
    )
    cold_df = rows.filter(~hot_keys.is_hot()).withColumn(
        "_tick", period_number(F.col(time), ONE_MICROSECOND)
    )
    hot_df = rows.filter(hot_keys.is_hot())
    hot_counts_df = sum_in_range(
        hot_df,
        hot_df.groupBy(*hot_keys.keys, time).count(),
        hot_keys.keys,
        probe_time=time,
        event_time=time,
        before=length,
        after=timedelta(0),
        sums={name: F.col("count")},
        hot_keys=hot_keys,
    )
    return (
        cold_df.withColumn(name, running_count - expired_count)
        .drop("_tick")
        .unionByName(hot_counts_df)
    )
