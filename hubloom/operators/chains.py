"""Absorbing Markov chains fitted from the transition counts of observed paths."""

import math
from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubloom.operators.rows import union_all

_TOLERANCE = 1e-13
_MAX_SEARCH_DIRECTIONS = 50


def compute_expected_wins(states_df: DataFrame, transitions_df: DataFrame) -> DataFrame:
    """Compute the expected number of paths that visit each ``state`` and end in a win.

    Let ``A`` be the diagonal matrix of visit counts minus the matrix of transition counts. If ``y``
    is a state's row of the inverse of ``A``, the result is ``y . wins / y[state]``. Rows are
    independent, so states are assigned to blocks round-robin. Each block's task receives the sparse
    entries of ``A`` and solves for its own rows one at a time, so the inverse is never
    materialized. The output has one row per state.

    Args:
        states_df: the integer ``state``, its ``visits`` count, and the ``wins`` directly after it.
        transitions_df: the transition count (``moves``) from each ``source`` to each ``target``.
    """
    num_blocks = math.isqrt(states_df.count()) + 1
    entries_df = union_all(
        [
            states_df.selectExpr(
                "state AS source", "state AS target", "visits AS value", "wins"
            ),
            transitions_df.selectExpr(
                "source", "target", "-moves AS value", "0 AS wins"
            ),
        ]
    )

    def solve_gcr(
        matvec: Callable[[np.ndarray], np.ndarray], residual: np.ndarray
    ) -> np.ndarray:
        """Solve a linear system with the generalized conjugate residual (GCR) method.

        See Eisenstat, Elman and Schultz (1983). It converges because neither the incoming nor the
        outgoing transition count of a state exceeds its visit count.
        """
        solution = np.zeros_like(residual)
        directions = deque(maxlen=_MAX_SEARCH_DIRECTIONS)
        while np.linalg.norm(residual) > _TOLERANCE:
            direction = np.stack([residual, matvec(residual)])
            for prev_direction in directions:
                direction -= (direction[1] @ prev_direction[1]) * prev_direction
            directions.append(direction := direction / np.linalg.norm(direction[1]))
            step_size = residual @ direction[1]
            solution = solution + step_size * direction[0]
            residual = residual - step_size * direction[1]
        return solution

    def solve_block(entries: pa.Table) -> pa.Table:
        state_ids, source_indices = np.unique(
            entries["source"].to_numpy(), return_inverse=True
        )
        target_indices = np.searchsorted(state_ids, entries["target"].to_numpy())
        values = entries["value"].to_numpy().astype(float)
        # Scale to a unit diagonal (Jacobi preconditioning), since visit counts vary widely.
        scale = (
            np.bincount(source_indices, values * (source_indices == target_indices))
            ** -0.5
        )
        values *= scale[source_indices] * scale[target_indices]
        wins = np.bincount(source_indices, entries["wins"].to_numpy())

        def compute_state_wins(state_index: int) -> float:
            unit_vector = (np.arange(len(state_ids)) == state_index).astype(float)
            row = scale * solve_gcr(
                lambda y: np.bincount(target_indices, y[source_indices] * values),
                unit_vector,
            )
            return max(row @ wins / row[state_index], 0.0)

        assigned_indices = np.arange(
            entries["block"][0].as_py(), len(state_ids), num_blocks
        )
        return pa.table(
            {
                "state": state_ids[assigned_indices],
                "wins": np.fromiter(map(compute_state_wins, assigned_indices), float),
            }
        )

    replicated_df = entries_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    grouped_by_block = replicated_df.repartition(num_blocks, "block").groupBy("block")
    return grouped_by_block.applyInArrow(solve_block, "state bigint, wins double")
