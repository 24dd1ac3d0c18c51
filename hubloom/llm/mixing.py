"""Source mixing to target weights, using balanced sampling with the cube method.

A source's sampling rate is its target divided by its size. Each document is included
``floor(rate)`` times, plus once more with probability equal to the fractional part. The flight
phase runs a random walk on these inclusion probabilities in the null space of two constraints (the
source's expected size and expected document count) until all but two are 0 or 1. The landing phase
resolves those two (Deville and Tillé, "Efficient balanced sampling: the cube method", 2004).

The flight phase runs on groups of bounded size. Undecided documents are merged into fewer groups
for the next round, so the landing phase runs only once per source, regardless of its size
(Chauvet, "Stratified balanced sampling", 2009).
"""

import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubloom.llm.corpus import Corpus, join_by_key
from hubloom.llm.expressions import word_count
from hubloom.operators.skew import lookup_join
from hubloom.runtime import materialize

_NUM_CONSTRAINTS = 2
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MixConfig:
    """Configuration for sampling a weighted mix of sources from a corpus.

    Attributes:
        weights: DataFrame of ``source`` and ``weight``. Null is a valid source, weights of
            duplicate sources are summed, and sources without a positive weight are excluded.
        budget: Size of the mix, as a multiple of the corpus size.
        max_epochs: Maximum sampling rate per source. Any excess is redistributed to other sources.
        size_of: Function that returns the size of a text, such as its word or token count.
        seed: Random seed. The same seed and rows give the same sample on any cluster.
        group_size: Approximate number of documents per flight-phase group.
    """

    weights: DataFrame
    budget: float = 1.0
    max_epochs: float = 1.0
    size_of: Callable[[Column], Column] = word_count
    seed: int = 0
    group_size: int = 1024

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or self.max_epochs <= 0
            or self.group_size < 2 * _NUM_CONSTRAINTS
        ):
            raise ValueError(
                "a mix needs a budget, positive epochs and groups of four or more"
            )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Each source deviates from its target by at most half the size of one document. Null text has
    size 0. Each input row is a separate sampling unit and produces one output row, even if its id
    is duplicated or null. Other columns are ignored, and empty input gives an empty result.

    Returns:
        ``doc_id``, ``source``, ``size``, the source's ``source_size`` and ``target``, and
        ``copies``.
    """
    plan_df = _sample_documents(
        Corpus.of(docs, id_column, text_column), config, source_column
    )
    return plan_df.select(
        "doc_id", "stratum.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Replicate each row by its ``copies`` from :func:`plan_mix`, preserving all columns."""
    corpus = Corpus.of(docs, id_column, text_column)
    sampled_df = (
        _sample_documents(corpus, config, source_column)
        .filter("copies > 0")
        .select("key", "copies")
    )
    rows_df = join_by_key(corpus.rows.select("key", "row"), sampled_df)
    return rows_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _sample_documents(
    corpus: Corpus, config: MixConfig, source_column: str
) -> DataFrame:
    # Wrap the source in a struct to get a null-safe join and grouping key.
    source = F.col("row")[source_column].cast("string").alias("source")
    size = F.coalesce(config.size_of(F.col("text")), F.lit(0)).cast("long")
    sizes_df = corpus.rows.select(
        "key", "doc_id", F.struct(source).alias("stratum"), size.alias("size")
    )
    sizes_df = materialize(sizes_df, "sizes")
    targets_df = materialize(_compute_source_targets(sizes_df, config), "targets")
    pending_df = lookup_join(
        sizes_df,
        targets_df,
        ["stratum"],
        lookup_rows=targets_df.count(),
        spread_by="key",
    ).withColumn("flight", F.pmod(F.xxhash64("key", F.lit(config.seed)), "flights"))

    fan_in = config.group_size // _NUM_CONSTRAINTS
    is_decided = F.col("copies") == F.floor("copies")
    decided_dfs: list[DataFrame] = []
    while not (decided_dfs and pending_df.isEmpty()):
        round_df = materialize(
            _run_flight_phase(pending_df, f"{config.seed} {len(decided_dfs)}"), "flight"
        )
        decided_dfs.append(round_df.filter(is_decided))
        pending_df = round_df.filter(~is_decided).withColumns(
            {
                "flight": F.expr(f"flight div {fan_in}"),
                "flights": F.ceil(F.col("flights") / fan_in),
            }
        )
    return reduce(DataFrame.union, decided_dfs).withColumn(
        "copies", F.col("copies").cast("int")
    )


def _compute_source_targets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap (water-filling).

    Sources saturate in ascending order of cap per unit weight. Assuming that a prefix of that order
    is saturated gives a candidate level (allocation per unit weight) for the remaining sources. The
    highest candidate is the true level.
    """
    weights_df = config.weights.groupBy(
        F.struct(F.col("source").cast("string").alias("source")).alias("stratum")
    ).agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    sources_df = (
        sizes_df.groupBy("stratum")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .join(weights_df, "stratum", "left")
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(config.max_epochs)
    saturation_order = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "stratum"
    )
    preceding_window = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_remaining(total: Column, used: Column) -> Column:
        return F.sum(total).over(full_window) - F.coalesce(
            F.sum(used).over(preceding_window), F.lit(0.0)
        )

    level = F.try_divide(
        get_remaining(F.col("source_size") * config.budget, cap),
        get_remaining(weight, weight),
    )
    allocation = weight * F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    return (
        sources_df.withColumn("level", F.when(weight > 0, level))
        .withColumn("target", F.least(cap, allocation))
        .selectExpr(
            "stratum",
            "source_size",
            "target",
            "coalesce(try_divide(target, source_size), 0) AS copies",
            f"ceil(documents / {config.group_size}) AS flights",
        )
    )


def _run_flight_phase(pending_df: DataFrame, seed: str) -> DataFrame:
    """Run the flight phase on each group, moving the expected ``copies`` towards integers.

    The landing phase also runs for any source that has only one group left.
    """

    def sample_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("key")
        rng = random.Random(f"{seed} {group['key'][0]}")
        sampler = CubeSampler(group["copies"].to_numpy(), group["size"].to_numpy(), rng)
        sampler.fly(_NUM_CONSTRAINTS)
        if group["flights"][0].as_py() == 1:
            sampler.land()
        copies_index = group.schema.get_field_index("copies")
        return group.set_column(
            copies_index, group.field(copies_index), pa.array(sampler.copies)
        )

    return pending_df.groupBy("stratum", "flight").applyInArrow(
        sample_group, pending_df.schema
    )


class CubeSampler:
    """Cube method sampler that moves a small group's inclusion probabilities to 0 or 1."""

    def __init__(
        self, copies: np.ndarray, sizes: np.ndarray, rng: random.Random
    ) -> None:
        self._certain = np.floor(copies)
        self._chances = _snap_to_integers(copies - self._certain)
        self._sizes = sizes.astype(float)
        self._draws = rng

    @property
    def copies(self) -> np.ndarray:
        """The current expected number of copies of each document."""
        return self._certain + self._chances

    def fly(self, constraints: int) -> None:
        """Run the flight phase until at most ``constraints`` documents are undecided.

        One constraint preserves the expected size; two also preserve the expected document count.
        Each step moves forward or backward along a null vector to a face of the unit cube, with
        probabilities chosen to leave every document's expectation unchanged.
        """
        while len(undecided := np.flatnonzero(self._chances % 1)) > constraints:
            direction = _null_vector(self._sizes[undecided], constraints)
            active = undecided[direction != 0]
            slopes = direction[direction != 0]
            probs = self._chances[active]
            max_forward = (((slopes > 0) - probs) / slopes).min()
            max_back = ((probs - (slopes < 0)) / slopes).min()
            step = (
                max_forward
                if self._draws.random() * (max_forward + max_back) < max_back
                else -max_back
            )
            self._chances[active] = _snap_to_integers(probs + step * slopes)

    def land(self) -> None:
        """Drop the document count constraint, rerun the flight phase and round the remainder."""
        self.fly(constraints=1)
        self._chances = self._chances.round()


def _null_vector(sizes: np.ndarray, constraints: int) -> np.ndarray:
    """Return the minimum-norm null vector that raises the largest document's probability.

    This decides large documents first and leaves small ones for the landing phase. If the other
    documents are too similar in size to offset the increase, the vector shifts probability among
    them instead.
    """
    largest_index = sizes.argmax()
    is_other = np.arange(len(sizes)) != largest_index
    uniform = is_other / (len(sizes) - 1) if constraints > 1 else np.zeros(len(sizes))
    deviations = (sizes - uniform @ sizes) * is_other
    if (sum_squares := deviations @ deviations) < _ROUNDING_TOLERANCE:
        return (np.arange(len(sizes)) == is_other.argmax()) - uniform
    return (
        ~is_other
        - uniform
        - deviations * ((sizes[largest_index] - uniform @ sizes) / sum_squares)
    )


def _snap_to_integers(probs: np.ndarray) -> np.ndarray:
    nearest = probs.round()
    return np.where(abs(probs - nearest) < _ROUNDING_TOLERANCE, nearest, probs)
