"""Versioned (SCD Type 2) history, with each end date derived from the next version's start.

Each key has at most one row per load, so window partitions are bounded by the number of loads.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubloom.functions.times import instant

OPEN_END_TS = datetime(9999, 12, 31)


def filter_changed_records(
    df: DataFrame, keys: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Keep each key's first record and those whose tracked columns differ from the previous one."""
    current = F.struct(*tracked_cols)
    previous = F.lag(current).over(Window.partitionBy(*keys).orderBy(time_col))
    flagged_df = df.withColumn("_repeats", current.eqNullSafe(previous))
    return flagged_df.filter("NOT _repeats").drop("_repeats")


def end_dated(
    df: DataFrame, keys: Sequence[str], time_col: str, end_col: str
) -> DataFrame:
    """Add ``end_col``: the start of the key's next version, or :data:`OPEN_END_TS` if none."""
    next_start = F.lead(time_col).over(Window.partitionBy(*keys).orderBy(time_col))
    return df.withColumn(end_col, F.coalesce(next_start, instant(OPEN_END_TS)))


def get_latest_versions(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the latest version of each key, including ties."""
    recency_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(time_col)))
    return df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")
