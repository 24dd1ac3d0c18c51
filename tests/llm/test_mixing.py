import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hubloom.llm import queries
from hubloom.llm.mixing import CubeSampler, MixConfig, mix_sources, plan_mix
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.frames import create_df
from tests.llm.documents import (
    assert_rows_unchanged,
    stored_rows,
    with_clashing_columns,
)

DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_mixing_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Compute per-source targets by iteratively capping sources that exceed the epoch limit."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s, share in shares.items()
            if share > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_near_targets(plan: list) -> None:
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1e-3
        )


def test_query_meets_reference_targets(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text", "source")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.encode().split())
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = reference_mixing_targets(sizes, weights, 1.5, 2.0)
    plan = queries.source_mixing(spark, sample_dir)
    expected = [
        (doc_id, len(text.encode().split()), sizes[s], targets[s])
        for doc_id, text, s in rows
    ]
    assert_rows_equal(plan.select("doc_id", "size", "source_size", "target"), expected)
    assert_near_targets(plan.collect())
    assert plan.filter("taken != size * copies OR copies NOT IN (0, 1, 2)").isEmpty()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 10_000), max_size=40), st.floats(0, 2), st.integers())
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_counts(
    sizes, rate, seed
):
    sampler = CubeSampler(
        np.full(len(sizes), rate), np.array(sizes), random.Random(seed)
    )
    sampler.fly(constraints=2)
    assert np.count_nonzero(sampler.copies % 1) <= 2
    assert sum(sampler.copies) == pytest.approx(rate * len(sizes), abs=1e-6)
    assert np.dot(sampler.copies, sizes) == pytest.approx(rate * sum(sizes), abs=1e-2)
    sampler.land()
    assert abs(np.dot(sampler.copies - rate, sizes)) <= max(sizes, default=0) / 2 + 1e-2


def test_flight_phase_is_unbiased():
    sizes = np.array([900, 300, 100, 50, 50, 20, 5, 0])
    samplers = [
        CubeSampler(np.full(len(sizes), 1.3), sizes, random.Random(seed))
        for seed in range(4000)
    ]
    for sampler in samplers:
        sampler.fly(constraints=2)
    assert np.mean([sampler.copies for sampler in samplers], axis=0) == pytest.approx(
        1.3, abs=0.025
    )


def test_multi_group_source_meets_target_and_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.randint(1, 60), "hot" if n % 5 else "cold") for n in range(1500)
    ]
    docs = create_df(spark, DOCS_SCHEMA, rows)
    config = MixConfig(
        create_df(spark, WEIGHTS_SCHEMA, [("hot", 3.0), ("cold", 1.0)]),
        budget=0.5,
        group_size=16,
    )
    plan = plan_mix(docs, config).collect()
    assert_near_targets(plan)
    hot_rows = [row for row in plan if row.source == "hot"]
    assert abs(sum(row.copies - row.target / row.source_size for row in hot_rows)) < 2
    assert to_sorted_rows(plan_mix(docs.repartition(3), config)) == to_sorted_rows(
        spark.createDataFrame(plan)
    )


def test_handles_nulls_long_texts_duplicates_and_column_collisions(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "w " * 200_000, "long"),
        (2, None, "empty"),
        (3, "c", "unlisted"),
    ]
    docs = with_clashing_columns(create_df(spark, DOCS_SCHEMA, rows))
    weights = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [(None, 1.0), ("long", 1.0), ("empty", 9.0), ("absent", 9.0)],
    )
    config = MixConfig(weights, budget=3, max_epochs=2)
    expected = [
        (1, None, 2, 4, 8.0, 2),
        (1, None, 2, 4, 8.0, 2),
        (None, "long", 200_000, 200_000, 400_000.0, 2),
        (2, "empty", 0, 0, 0.0, 0),
        (3, "unlisted", 1, 1, 0.0, 0),
    ]
    assert_rows_equal(plan_mix(docs, config), expected)
    assert_rows_unchanged(mix_sources(docs, config), docs, [1, 1, 1, 1, None, None])


def test_standard_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = create_df(
        spark,
        DOCS_SCHEMA,
        [(n, "", s) for n, s in enumerate([None, "é", "b", "Z", "b"])],
    )
    assert_rows_equal(
        queries.build_standard_mix(docs).weights,
        [("Z", 5), ("b", 2), ("é", 1), (None, 5)],
    )


def test_handles_empty_input(spark):
    docs = create_df(spark, DOCS_SCHEMA, [])
    assert plan_mix(docs, queries.build_standard_mix(docs)).collect() == []
