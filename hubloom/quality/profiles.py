"""Data profiles for detecting feed drift: late arrivals, column statistics and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubloom.advertising.facts import deduplicate_per_load
from hubloom.functions.times import timestamp_array_literal
from hubloom.operators.rows import drop_null_rows
from hubloom.schema import TEXT, Feed
from hubloom.sources.loads import list_load_times
from hubloom.vault.expressions import diff_hash

# A HyperLogLog sketch with 2^14 registers has a relative error of about 0.8%.
_SKETCH_PRECISION = 14


def count_late_arrivals(
    staged: DataFrame, feed: Feed, event_time_column: str
) -> DataFrame:
    """Count events by the load they first arrived in and the number of loads they missed.

    A load counts as missed if it ran on a later date than the event, before the event arrived.
    """
    load_times = timestamp_array_literal(list_load_times([staged]))
    missed_loads = F.filter(
        load_times,
        lambda ts: (ts < F.col("load_ts")) & (ts.cast("date") > F.col("event_date")),
    )
    return (
        drop_null_rows(staged, feed.essential)
        .groupBy(*feed.business_key)
        .agg(F.min("load_ts").alias("load_ts"))
        .groupBy("load_ts", F.to_date(event_time_column).alias("event_date"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col(event_time_column) > F.col("load_ts")).alias(
                "future_events"
            ),
            F.min(event_time_column).alias("oldest_event_ts"),
        )
        .groupBy("load_ts", F.size(missed_loads).alias("loads_missed"))
        .agg(
            F.sum("events").alias("events"),
            F.sum("future_events").alias("future_events"),
            F.min("oldest_event_ts").alias("oldest_event_ts"),
        )
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], per: Sequence[str]
) -> DataFrame:
    """Compute each column's null count, max length and approximate distinct count in one scan."""

    def build_column_stats(name: str) -> Column:
        is_text = df.schema[name].dataType == TEXT
        # Hash first so the sketch accepts any type and counts empty strings, which it would skip.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), _SKETCH_PRECISION
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_rows"),
            (F.max(F.length(name)) if is_text else F.lit(None).cast("int")).alias(
                "max_length"
            ),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    profiles = F.array(*map(build_column_stats, columns))
    return (
        df.groupBy(*per)
        .agg(profiles.alias("profiles"))
        .select(*per, F.inline("profiles"))
    )


def column_changes(staged: DataFrame, feed: Feed) -> DataFrame:
    """Count the keys whose value changed since their previous row, per load and dimension attribute.

    A column that changes far more often than the rest is a candidate for its own satellite. A change
    is ``unnoticed`` if the hash diff stays the same (e.g. null to empty string), in which case the
    history keeps the old value.
    """
    attributes = [name for name in feed.columns if name not in feed.business_key]
    deduplicated_df = deduplicate_per_load(drop_null_rows(staged, feed.essential), feed)
    history_window = Window.partitionBy(*feed.business_key).orderBy("load_ts")
    change_exprs = (
        f"'{name}', NOT `{name}` <=> before.`{name}`" for name in attributes
    )
    return (
        deduplicated_df.withColumn("hash_diff", diff_hash(deduplicated_df, attributes))
        .withColumn(
            "before", F.lag(F.struct("hash_diff", *attributes)).over(history_window)
        )
        .filter("before IS NOT NULL")
        .selectExpr(
            "load_ts",
            "hash_diff = before.hash_diff AS same_hash",
            f"stack({len(attributes)}, {', '.join(change_exprs)}) AS (column_name, changed)",
        )
        .groupBy("load_ts", "column_name")
        .agg(
            F.expr("count(*) AS compared_keys"),
            F.expr("count_if(changed) AS changed_keys"),
            F.expr("count_if(changed AND same_hash) AS unnoticed_keys"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_percent: float = 1
) -> DataFrame:
    """Return each column's values that occur in at least ``min_percent`` of rows, with counts.

    A bounded-size frequent-items sketch finds candidates with no false negatives. Only those are
    then counted, which avoids shuffling columns with billions of distinct values.
    """
    candidates = df.stat.freqItems(list(columns), min_percent / 200).first()
    entries = [F.struct(F.lit(None).cast("string"), F.lit(""))]
    for name, values in zip(columns, candidates):
        is_candidate = F.col(name).isin(
            [value for value in values if value is not None]
        )
        entries.append(
            F.struct(F.lit(name), F.when(is_candidate, F.col(name).cast("string")))
        )
    counts_df = (
        df.select(F.inline(F.array(*entries)).alias("column_name", "key_value"))
        .filter("key_value IS NOT NULL")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
    )
    # Every row emits a sentinel entry with a null column name, so the max count is the row total.
    return (
        counts_df.agg(
            F.collect_list(F.struct(*counts_df.columns)).alias("counts"),
            F.max("estimated_rows").alias("total_rows"),
        )
        .select(F.inline("counts"), "total_rows")
        .filter("column_name IS NOT NULL")
        .filter(F.col("estimated_rows") * 100 >= F.col("total_rows") * min_percent)
    )
