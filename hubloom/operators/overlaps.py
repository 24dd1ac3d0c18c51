"""Exact sizes of the pairwise intersections of many large sets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MEMBERS_PER_BLOCK = 4_096
_SETS_PER_TILE = 1_024


def compute_intersection_sizes(
    memberships_df: DataFrame, member_column: str, set_id_column: str
) -> DataFrame:
    """Compute the intersection size of each pair of sets, as ``(set_a, set_b, shared)``.

    Only pairs with ``set_a <= set_b`` and a non-empty intersection are returned. A set paired with
    itself gives its size. Set IDs must be integers.

    A self-join on the member would be quadratic in the number of sets each member belongs to.
    Instead, each task multiplies blocks of its member-by-set incidence matrix by their transposes,
    and only the partial counts are shuffled.
    """
    members_per_block = _MEMBERS_PER_BLOCK
    sets_per_tile = _SETS_PER_TILE

    # Nested functions are pickled by value, so executors need only NumPy and Arrow.
    def build_tile(
        row_indices: np.ndarray, col_indices: np.ndarray, start: int
    ) -> np.ndarray:
        in_tile = (col_indices >= start) & (col_indices < start + sets_per_tile)
        incidence = np.zeros(
            (row_indices.max() + 1, col_indices[in_tile].max() - start + 1), np.float32
        )
        incidence[row_indices[in_tile], col_indices[in_tile] - start] = 1
        return incidence

    def count_block_intersections(
        member_sets: pa.ListArray,
    ) -> Iterator[pa.RecordBatch]:
        set_ids, col_indices = np.unique(
            member_sets.flatten().to_numpy(), return_inverse=True
        )
        row_indices = np.repeat(
            np.arange(len(member_sets)), member_sets.value_lengths().to_numpy()
        )
        for left_start in range(0, len(set_ids), sets_per_tile):
            left_tile = build_tile(row_indices, col_indices, left_start)
            for right_start in range(left_start, len(set_ids), sets_per_tile):
                product = np.triu(
                    left_tile.T @ build_tile(row_indices, col_indices, right_start),
                    left_start - right_start,
                )
                i, j = product.nonzero()
                arrays = [
                    set_ids[left_start + i],
                    set_ids[right_start + j],
                    product[i, j].astype(np.int64),
                ]
                yield pa.record_batch(arrays, names=["set_a", "set_b", "shared"])

    def count_partition_intersections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), members_per_block):
                yield from count_block_intersections(
                    batch["sets"].slice(start, members_per_block)
                )

    return (
        memberships_df.groupBy(member_column)
        .agg(F.collect_set(F.col(set_id_column).cast("bigint")).alias("sets"))
        .select("sets")
        .mapInArrow(
            count_partition_intersections, "set_a bigint, set_b bigint, shared bigint"
        )
        .groupBy("set_a", "set_b")
        .agg(F.sum("shared").alias("shared"))
    )
