import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from hubloom.llm import queries
from hubloom.llm.char_ngrams import NgramHasher, TfIdf
from hubloom.llm.ftrl import FtrlOptimiser, fit_temperature, log_softmax
from hubloom.llm.language_id import (
    TrainingConfig,
    fit_classifier,
    identify_languages,
    filter_by_language,
)
from tests.comparison import assert_rows_equal
from tests.frames import create_df
from tests.llm.documents import (
    assert_rows_unchanged,
    documents,
    random_text,
    stored_rows,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, lang string"

# Alphabets of three synthetic languages.
ALPHABETS = {"north": "aeiklnst", "south": "aeiolnrs", "east": "аеиклнст"}


@pytest.fixture(scope="module")
def hasher() -> NgramHasher:
    return NgramHasher()


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (random_text(n, 12, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(90)
    ]
    return create_df(
        spark,
        LABELLED_SCHEMA,
        [*rows, (None, "none"), ("123", "digits"), ("abc", None)],
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_classifier(
        examples, TrainingConfig(examples_per_language=80, shard_examples=100)
    )


@pytest.mark.parametrize("repeats", [1, 200_000])
def test_counts_ngrams_over_full_text(hasher, repeats):
    normalized = " " + "abb é " * repeats
    ngrams = Counter(
        normalized[n : n + size]
        for size in (1, 2, 3)
        for n in range(len(normalized) - size + 1)
    )
    _, counts = hasher.counts("ABb, 12 É\n" * repeats)
    assert sorted(counts) == sorted(ngrams.values())


def test_tfidf_vectors_upweight_rare_ngrams_and_have_unit_norm(spark):
    tfidf = TfIdf.fit(
        create_df(spark, "text string", zip(["ab", "a", "a"])), NgramHasher(longest=1)
    )
    _, values = tfidf.vector("aab z")
    weights = np.array([1 + np.log(3), 1 + np.log(2), 1 + np.log(4 / 2)])
    assert sorted(values) == pytest.approx(sorted(weights / np.linalg.norm(weights)))


def test_first_ftrl_update_matches_formula_and_l1_zeroes_small_weights():
    optimiser = FtrlOptimiser(rate=0.5, damping=1, l1=0.1, l2=2)
    state = np.zeros((3, 2, 2))
    optimiser.learn(state, (np.array([0, 2]), np.array([1.0, 0.1])), label=0)
    expected_weight = (0.5 - 0.1) / ((1 + 0.5) / 0.5 + 2)
    assert optimiser.weights(state).ravel() == pytest.approx(
        [expected_weight, -expected_weight, 0, 0, 0, 0]
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(5000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in np.exp(log_softmax(logits))])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_calibration_on_small_holdout_reduces_log_loss(spark):
    def generate_examples(seeds: range) -> list[tuple[str, str]]:
        return [
            (random_text(n, 12, letters), lang)
            for lang, letters in ALPHABETS.items()
            for n in seeds
        ]

    def log_loss(model) -> float:
        return -sum(
            log_softmax(model.logits(text) / model.temperature)[
                model.languages.index(lang)
            ]
            for text, lang in generate_examples(range(100, 150))
        )

    calibrated_model = fit_classifier(
        create_df(spark, LABELLED_SCHEMA, generate_examples(range(32)))
    )
    assert log_loss(calibrated_model) < log_loss(
        replace(calibrated_model, temperature=1.0)
    )


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, sample_dir):
    labels = dict(stored_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.language_id(spark, sample_dir).collect()
    expected_split = {doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels}
    assert {row.doc_id: row.held_out for row in rows} == expected_split
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.05)


def test_model_is_sparse_and_independent_of_partitioning(examples, model):
    config = TrainingConfig(examples_per_language=80, shard_examples=100)
    refit_model = fit_classifier(examples.repartition(3), config)
    assert model.languages == ("east", "north", "south")
    assert (model.weights == 0).any() and model.temperature != 1
    assert refit_model.weights == pytest.approx(model.weights)


def test_handles_nulls_long_texts_duplicates_and_column_collisions(spark, model):
    north = random_text(500, 30, ALPHABETS["north"])
    east = random_text(501, 200_000, ALPHABETS["east"])
    rows = [
        (1, None),
        (2, ""),
        (3, "4½ \u0301"),
        (4, north),
        (4, north),
        (None, f"{north} {east}"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = identify_languages(docs, model).selectExpr(
        "doc_id", "lang_pred", "round(score)"
    )
    identified_rows = [(4, "north", 1.0), (4, "north", 1.0), (None, "east", 1.0)]
    assert_rows_equal(result, [(n, "und", 0.0) for n in (1, 2, 3)] + identified_rows)
    assert_rows_unchanged(filter_by_language(docs, model), docs, [4, 4, None])
    assert_rows_unchanged(
        filter_by_language(docs, model, languages=["east"]), docs, [None]
    )


def test_empty_training_set_predicts_undetermined_and_keeps_alphabetic_text(spark):
    model = fit_classifier(create_df(spark, LABELLED_SCHEMA, []))
    docs = documents(spark, [(1, "abc"), (2, "1"), (3, None)])
    assert_rows_equal(
        identify_languages(docs, model), [(n, "und", 0.0) for n in (1, 2, 3)]
    )
    assert_rows_equal(filter_by_language(docs, model), [(1, "abc")])
    assert identify_languages(documents(spark, []), model).collect() == []
