"""Helpers for tables that hold multiple loads, each identified by its ``load_ts``."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubloom.functions.times import instant
from hubloom.operators.rows import union_all, union_distinct
from hubloom.schema import BIGINT, INT, LOAD_ID, LOAD_TS
from hubloom.sources.increments import to_event_day


class LoadExtent(NamedTuple):
    """Statistics for the rows that one load added to one table.

    Attributes:
        load_ts: the load timestamp.
        rows: the row count.
        days: the distinct event days, if the table holds events.
        ids: the minimum and maximum ``load_id``, if every row has one.
    """

    load_ts: datetime
    rows: int
    days: Sequence[int]
    ids: Sequence[int] | None

    def pick(self, df: DataFrame) -> DataFrame:
        """Filter a table that holds multiple loads to this load's rows.

        Spark cannot push TIMESTAMP_NTZ filters down to Parquet, but can skip data by ID range.
        """
        load_df = filter_by_load(df, self.load_ts)
        return (
            load_df.filter(F.col(LOAD_ID.name).between(*self.ids))
            if self.ids
            else load_df
        )


# The load that a run reads from each table, keyed by table name.
LoadCoverage = Mapping[str, LoadExtent]


def filter_by_load(df: DataFrame, load_ts: datetime) -> DataFrame:
    """Return the rows staged by the given load."""
    return df.filter(F.col(LOAD_TS.name) == instant(load_ts))


def filter_by_coverage(
    tables: Mapping[str, DataFrame], coverage: LoadCoverage
) -> dict[str, DataFrame]:
    """Filter each table to its load in ``coverage``. Tables not covered are returned empty."""
    return {
        name: coverage[name].pick(df) if name in coverage else df.limit(0)
        for name, df in tables.items()
    }


def split_by_load(df: DataFrame) -> dict[datetime, DataFrame]:
    """Split a table into one DataFrame per load, oldest first."""
    calendar = build_load_calendar({"table": df}, event_times={})
    return {
        load_ts: coverage["table"].pick(df) for load_ts, coverage in calendar.items()
    }


def get_latest_loads(
    calendar: Mapping[datetime, LoadCoverage], as_of: datetime
) -> LoadCoverage:
    """Return each table's latest load at or before ``as_of``."""
    past_coverages = (
        calendar[load_ts] for load_ts in sorted(calendar) if load_ts <= as_of
    )
    return {
        name: extent for coverage in past_coverages for name, extent in coverage.items()
    }


def list_load_times(tables: Iterable[DataFrame]) -> list[datetime]:
    """Return the distinct load timestamps across ``tables``, oldest first."""
    load_times_df = union_distinct(table.select(LOAD_TS.name) for table in tables)
    return sorted(row[0] for row in load_times_df.collect())


def build_load_calendar(
    tables: Mapping[str, DataFrame], event_times: Mapping[str, str]
) -> dict[datetime, LoadCoverage]:
    """Return each load's coverage, oldest first. The result grows with loads and days, not rows.

    Args:
        event_times: the event time column of each table that holds events.
    """
    table_names = list(tables)

    def select_load_metadata(name: str) -> DataFrame:
        df = tables[name]
        day = (
            to_event_day(F.col(event_times[name]))
            if name in event_times
            else F.lit(None)
        )
        load_id = F.col(LOAD_ID.name) if LOAD_ID.name in df.columns else F.lit(None)
        columns = (
            LOAD_TS.name,
            F.lit(table_names.index(name)),
            day.cast(INT),
            load_id.cast(BIGINT),
        )
        return df.select(*columns).toDF("load_ts", "table_no", "day", "id")

    extents_df = (
        union_all(map(select_load_metadata, table_names))
        .groupBy("load_ts", "table_no", "day")
        .agg(
            *map(
                F.expr,
                ["count(*) rows", "count(id) ids", "min(id) first", "max(id) last"],
            )
        )
        .groupBy("load_ts", "table_no")
        .agg(
            F.sum("rows"),
            F.collect_list("day"),
            F.expr("if(sum(ids) = sum(rows), array(min(first), max(last)), NULL)"),
        )
    )
    calendar: dict[datetime, dict[str, LoadExtent]] = defaultdict(dict)
    for load_ts, table_index, *stats in extents_df.collect():
        calendar[load_ts][table_names[table_index]] = LoadExtent(load_ts, *stats)
    return dict(sorted(calendar.items()))
