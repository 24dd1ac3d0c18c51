import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hubloom.llm import queries, sql
from hubloom.llm.lattice import Lattice, Vocabulary
from hubloom.llm.lm_scoring import SubwordModel, score_documents
from hubloom.llm.tokenizer_files import TokenizerFile
from hubloom.sources.tables import read_table
from tests.comparison import assert_rows_equal, assert_matches_sql, connect
from tests.llm.documents import documents, with_clashing_columns

SCORES = {
    b"a": -1.5,
    b"b": -2.5,
    b" ": -2.0,
    b" a": -2.2,
    b"ab": -1.8,
    b"aba": -3.0,
    b"  ": -1.1,
}
VOCABULARY = Vocabulary.from_scores(SCORES)
LOG_PROBS = np.log(VOCABULARY.prior)


def get_node_id(piece: bytes) -> int:
    node = 0
    for byte in piece:
        node = VOCABULARY.moves.tolist().index(256 * node + byte) + 1
    return node


def segmentations(text: bytes) -> Iterator[list[int]]:
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if end == 1 or text[:end] in SCORES:
            yield from (
                [get_node_id(text[:end]), *rest] for rest in segmentations(text[end:])
            )


def chance(text: bytes, log_probs: np.ndarray = LOG_PROBS) -> float:
    return sum(math.exp(log_probs[path].sum()) for path in segmentations(text))


def test_prior_preserves_unigram_ratios_and_uses_zipf_for_ranks():
    assert LOG_PROBS[get_node_id(b"ab")] - LOG_PROBS[
        get_node_id(b"aba")
    ] == pytest.approx(1.2)
    assert VOCABULARY.prior.sum() == pytest.approx(1)
    zipf_prior = Vocabulary.from_scores({b"a": -1e9, b"b": -2.0}).prior
    assert zipf_prior[get_node_id(b"b")] / zipf_prior[
        get_node_id(b"a")
    ] == pytest.approx(11 / 10)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("abé", min_size=1, max_size=6).map(str.encode), min_size=1, max_size=4
    )
)
def test_forward_backward_matches_brute_force_enumeration(words):
    lattice = Lattice(VOCABULARY, words)
    expected_counts = Counter()
    for occurrences, word in enumerate(words, 1):
        marginal_prob = chance(b" " + word)
        for path in segmentations(b" " + word):
            for node in path:
                expected_counts[node] += (
                    occurrences * math.exp(LOG_PROBS[path].sum()) / marginal_prob
                )
    expected_log_likelihoods = [math.log(chance(b" " + word)) for word in words]
    assert lattice.log_likelihoods(LOG_PROBS) == pytest.approx(expected_log_likelihoods)
    counts = lattice.expected_counts(LOG_PROBS, np.arange(1, len(words) + 1))
    assert {node: counts[node] for node in np.flatnonzero(counts)} == pytest.approx(
        dict(expected_counts)
    )


def test_long_word_does_not_underflow():
    [log_likelihood] = Lattice(VOCABULARY, [b"ab" * 5000]).log_likelihoods(LOG_PROBS)
    assert (
        5000 * LOG_PROBS[get_node_id(b"ab")] + LOG_PROBS[get_node_id(b" ")]
        < log_likelihood
        < -1000
    )


@pytest.mark.parametrize("frequent_words", [0, 2, 100])
def test_score_is_marginal_log_probability_of_full_text(spark, frequent_words):
    train_df = documents(spark, enumerate(["ab ab ab AB a a b", None, "aba"]))
    model = SubwordModel.fit(train_df, VOCABULARY, passes=1, prior_pieces=5)
    texts = {" ab a é": " Ab\n a é", " ba ab ab": "ba ab ab", "": ""}
    scores = score_documents(
        documents(spark, enumerate(texts.values())),
        model,
        frequent_words=frequent_words,
    )
    eos_prob = math.exp(model.log_probs[0])
    expected = [
        math.log10(chance(text.encode(), model.log_probs) * eos_prob) for text in texts
    ]
    assert_rows_equal(scores.select("doc_id", "score"), enumerate(expected))


def test_query_matches_baseline_sql(spark, sample_dir):
    connection = connect(sample_dir)
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), [str], int
    )
    result = queries.lm_scoring(spark, sample_dir).toArrow()
    assert_matches_sql(
        result.drop_columns("score"), connection, sql.WORD_UNIGRAM_SCORES
    )
    assert all(-math.inf < score < 0 for score in result["score"].to_pylist())


def test_training_improves_held_out_likelihood(spark, data_root):
    docs = read_table(spark, str(data_root / "sf0.001"), "documents")
    vocabulary = Vocabulary.from_scores(
        TokenizerFile.read(queries.TOKENIZER).scored_pieces()
    )
    held_out = queries.is_held_out(folds=5)
    models = (
        SubwordModel.fit(docs.filter(~held_out), vocabulary, passes=n) for n in (0, 2)
    )
    before, after = (
        score_documents(docs.filter(held_out), model).collect() for model in models
    )
    assert sum(row.score for row in after) > 0.8 * sum(row.score for row in before)


def test_handles_nulls_long_texts_duplicates_and_column_collisions(spark):
    rows = [
        (1, None),
        (2, " "),
        (3, "a b"),
        (3, "a b"),
        (None, "ab " * 300_000 + "b" * 100_000),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    model = SubwordModel.fit(docs.filter("doc_id IS NOT NULL"), VOCABULARY)
    assert (model.documents, model.tokens, model.distinct_tokens) == (4, 8, 3)
    scores = score_documents(docs, model).filter("score BETWEEN -1e7 AND 0")
    expected = [(1, 1, 1), (2, 1, 1), (3, 3, 3), (3, 3, 3), (None, 300_002, 1)]
    assert_rows_equal(scores.select("doc_id", "n_tokens", "n_known"), expected)


def test_handles_empty_input(spark):
    model = SubwordModel.fit(documents(spark, []), VOCABULARY)
    assert model.log_probs == pytest.approx(LOG_PROBS)
    assert score_documents(documents(spark, []), model).collect() == []
    assert score_documents(documents(spark, [(1, "a")]), model).first()[:4] == (
        1,
        2,
        0,
        0.0,
    )
