"""Compaction of the landing zone's small files into a few files per source and day.

Compaction never deletes data. It writes new files, validates them, and commits a record that they
supersede all flushes so far. Readers then ignore the old files, and
:meth:`LandingZone.retired_folders` lists them for cleanup by the storage layer.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubloom.operators.constraints import raise_on_violations
from hubloom.operators.rows import union_all
from hubloom.runtime import run_in_parallel, materialize, clone_session
from hubloom.sources.increments import Receipt
from hubloom.streaming.landing import (
    DATE_LEVEL,
    SOURCE_LEVEL,
    UNSORTED_WRITES,
    WIDEST_FILE,
    group_by_columns,
    folder_of,
    write_folders,
)
from hubloom.streaming.zone import LandingZone, as_entries

ROWS_PER_MERGED_FILE = 4_000_000

_CONTENT_COLUMNS = ["source", "sent_date", "row_count", "value_count"]
_SENT_DAY_SQL = "unix_date(date(sent_ts))"


def compact(zone: LandingZone, rows_per_file: int = ROWS_PER_MERGED_FILE) -> DataFrame:
    """Compact the days that have new flushes, including their previously compacted data.

    Sources with the same columns are compacted in a single Spark job. A failure before the final
    commit leaves the zone unchanged.

    Returns:
        One row per compacted ``source`` and ``sent_date``, with the ``row_count`` and
        ``value_count`` of the new files, plus ``files_before`` and ``files_after``.
    """
    flushes = zone.unmerged_flushes()
    generation = max((part.increment for part in flushes), default="")
    input_parts = flushes + _find_parts_to_recompact(zone, flushes)
    input_stats = _compute_partition_stats(zone, input_parts)

    def compact_group(
        group: tuple[int, tuple[Sequence[str], list[Receipt]]],
    ) -> list[Receipt]:
        group_index, (columns, parts) = group
        group_stats = input_stats.filter(
            F.col("source").isin(list({part.label for part in parts}))
        )
        partitions = group_stats.selectExpr(
            "source",
            "unix_date(sent_date) AS day",
            "string(sent_date) AS subfolder",
            "row_count AS rows",
            f"least(ceil(row_count / {rows_per_file}), files) AS files",
        )
        return _write_by_day(
            zone, parts, columns, partitions.toArrow(), generation, group_index
        )

    groups = enumerate(_group_by_merged_columns(input_parts).items())
    receipts = [
        part
        for parts in run_in_parallel(zone.spark, compact_group, groups)
        for part in parts
    ]
    report = input_stats.withColumnRenamed("files", "files_before").join(
        _compute_partition_stats(zone, receipts).withColumnRenamed(
            "files", "files_after"
        ),
        _CONTENT_COLUMNS,
        "full",
    )
    mismatches = report.filter("files_before IS NULL OR files_after IS NULL")
    raise_on_violations(mismatches, "the merged files differ from the landed ones")
    if receipts:
        zone.merged.commit(generation, receipts)
    return report


def _find_parts_to_recompact(
    zone: LandingZone, flushes: list[Receipt]
) -> list[Receipt]:
    """Return the compacted parts whose source and day also occur in the new flushes."""
    compacted_parts = zone.merged_days()
    if not compacted_parts:
        return []
    metadata_df = as_entries(zone.scan(zone.exact, flushes, []))
    affected_keys = map(
        tuple, metadata_df.selectExpr("source", _SENT_DAY_SQL).distinct().collect()
    )
    return [compacted_parts[key] for key in affected_keys if key in compacted_parts]


def _group_by_merged_columns(
    parts: list[Receipt],
) -> dict[tuple[str, ...], list[Receipt]]:
    """Group parts by their source's output columns, capped at the ``WIDEST_FILE`` most frequent."""
    column_counts: dict[str, Counter[str]] = defaultdict(Counter)
    for part in parts:
        column_counts[part.label].update(part.counts)
    columns_by_source = {
        source: tuple(sorted(name for name, _ in counts.most_common(WIDEST_FILE)))
        for source, counts in column_counts.items()
    }
    groups = defaultdict(list)
    for part in parts:
        groups[columns_by_source[part.label]].append(part)
    return groups


def _compute_partition_stats(zone: LandingZone, parts: list[Receipt]) -> DataFrame:
    """Count the rows, values and files per source and day in the given parts."""

    def select_row_stats(landed_df: DataFrame) -> DataFrame:
        return as_entries(landed_df).selectExpr(
            "source",
            "date(sent_ts) AS sent_date",
            "size(entries) AS size",
            "input_file_name() AS file",
        )

    grouped = zone.reshaped(parts, select_row_stats).groupBy("source", "sent_date")
    agg_exprs = (
        "count(*) AS row_count",
        "sum(size) AS value_count",
        "count(DISTINCT file) AS files",
    )
    return materialize(grouped.agg(*map(F.expr, agg_exprs)), "census")


def _write_by_day(
    zone: LandingZone,
    parts: list[Receipt],
    columns: Sequence[str],
    partitions: pa.Table,
    generation: str,
    group_index: int,
) -> list[Receipt]:
    session = clone_session(zone.exact, UNSORTED_WRITES)
    scans = (
        zone.scan(session, group_parts, names)
        for names, group_parts in group_by_columns(parts).items()
    )
    messages = union_all(map(as_entries, scans)).withColumns(
        {"fields": F.map_from_entries("entries"), "day": F.expr(_SENT_DAY_SQL)}
    )
    path = f"{generation}/{group_index}"
    write_folders(
        messages, partitions, "day", columns, f"{zone.merged.root}/{path}", DATE_LEVEL
    )
    return [
        Receipt(
            generation,
            f"{path}/{SOURCE_LEVEL}={folder_of(partition['source'])}/{DATE_LEVEL}={partition['subfolder']}",
            partition["rows"],
            days=[partition["day"]],
            label=partition["source"],
            counts=dict.fromkeys(columns, partition["rows"]),
        )
        for partition in partitions.to_pylist()
    ]
