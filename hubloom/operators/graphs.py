"""Iterative graph algorithms. Iterations are materialized to shared storage to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubloom.operators.skew import HotKeys
from hubloom.runtime import run_in_parallel, materialize

# Hops within one query plan reuse the edge shuffles, but long plans are slow to optimize.
_HOPS_PER_PLAN = 5


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of the undirected edges ``(a, b)``.

    Uses randomized contraction: each iteration merges every node into its neighbour with the
    smallest hash. This shrinks any graph by a constant factor in expectation, so even a long path
    takes a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). The label is one of the component's nodes.
    """
    edges_df = materialize(edges_df.select("a", "b").distinct(), "edges")
    iterations: list[tuple[DataFrame, HotKeys]] = []
    while not (iterations and edges_df.isEmpty()):
        adjacency_df = edges_df.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        hot_nodes = HotKeys.measure(adjacency_df, "node")
        representative = F.min_by(
            "neighbour", F.xxhash64("neighbour", F.lit(len(iterations)))
        )
        mapping_df = materialize(
            adjacency_df.groupBy("node").agg(representative.alias("component")),
            "merged",
        )
        iterations.append((mapping_df, hot_nodes))
        contracted_df = _relabel_nodes(
            _relabel_nodes(edges_df, "a", mapping_df, hot_nodes),
            "b",
            mapping_df,
            hot_nodes,
        )
        edges_df = materialize(contracted_df.filter("a != b").distinct(), "edges")

    # Propagate labels backwards so that each iteration's nodes are joined only once.
    labels_df, _ = iterations.pop()
    for mapping_df, hot_nodes in reversed(iterations):
        labels_df = _relabel_nodes(mapping_df, "component", labels_df, hot_nodes)
    return labels_df.select("node", "component")


def _relabel_nodes(
    pairs_df: DataFrame, column: str, labels_df: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    (other_column,) = set(pairs_df.columns) - {column}
    nodes_df = pairs_df.select(
        F.col(column).alias("node"), F.col(other_column).alias("other")
    )
    return hot_nodes.join(nodes_df, labels_df, spread_by="other", how="left").select(
        F.coalesce("component", "node").alias(column),
        F.col("other").alias(other_column),
    )


def random_walk_with_restart(
    edges_df: DataFrame, num_steps: int, restart_prob: float
) -> DataFrame:
    """Compute the distribution of a random walk on a bipartite graph after ``num_steps`` steps.

    The walk starts at a uniformly chosen seed and, at every step, restarts at one with probability
    ``restart_prob``. Seeds are left nodes, so each iteration takes two steps, from left to left.

    Args:
        edges_df: distinct ``left`` and ``right`` pairs, with the left node's ``is_seed`` flag.

    Returns:
        One row per ``left`` node, with ``is_seed``, ``degree`` and ``probability``.
    """
    edges_df = materialize(edges_df, "edges")
    hot_left, hot_right = run_in_parallel(
        edges_df.sparkSession,
        lambda side: HotKeys.measure(edges_df, side),
        ["left", "right"],
    )
    node_aggs = [F.expr("bool_or(is_seed) AS is_seed"), F.expr("count(*) AS degree")]
    nodes_df = edges_df.groupBy("left").agg(*node_aggs)
    num_seeds = nodes_df.filter("is_seed").count()
    seed_prob = F.col("is_seed").cast("double") / max(num_seeds, 1)

    nodes_df = nodes_df.withColumn(
        "probability", seed_prob * (restart_prob if num_steps % 2 else 1.0)
    )
    for hop in range(1, num_steps // 2 + 1):
        left_messages_df = nodes_df.selectExpr("left", "probability / degree AS share")
        right_messages_df = (
            hot_left.join(edges_df, left_messages_df, spread_by="right")
            .groupBy("right")
            .agg(F.avg("share").alias("share"))
        )
        nodes_df = (
            hot_right.join(edges_df, right_messages_df, spread_by="left")
            .groupBy("left")
            .agg(*node_aggs, F.sum("share").alias("arrived"))
            .withColumn(
                "probability",
                F.col("arrived") * (1 - restart_prob) ** 2 + seed_prob * restart_prob,
            )
            .drop("arrived")
        )
        if hop % _HOPS_PER_PLAN == 0:
            nodes_df = materialize(nodes_df, "walk")
    return nodes_df
