"""Document scoring by marginal probability under a unigram subword language model.

The pieces and their initial probabilities come from an existing tokenizer. Expectation
maximisation (EM) adapts the probabilities to the corpus, while the pieces stay fixed. Each text is
tokenized into ASCII-lowercased words followed by one end-of-text token. No piece spans two words,
so a document's marginal probability is the product of its words' marginals, and each distinct
word's lattice is evaluated only once.

A smoothed word-level unigram model is also scored as a baseline.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubloom.llm.batches import iter_batch_slices
from hubloom.llm.corpus import Corpus
from hubloom.llm.lattice import Lattice, Vocabulary
from hubloom.operators.skew import salted_join
from hubloom.runtime import materialize

# Limits on the number and length of words whose scores are broadcast (about 10 MB in total). All
# other words are scored with a shuffle join.
MAX_FREQUENT_WORDS = 200_000
_MAX_FREQUENT_WORD_BYTES = 32

_TEXT_BYTES_PER_SLICE = 8 << 20
_LATTICE_BYTES_PER_SLICE = 1 << 16
_SMOOTHING = 0.5
_END_TOKEN_ID = 0
_SUM_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class SubwordModel:
    """A fitted unigram subword language model.

    Attributes:
        vocabulary: The subword pieces.
        log_probs: Natural log of each piece's probability.
        word_counts: Each UTF-8 encoded ``word`` in the training texts, with its ``count``.
        documents: Number of training texts, which equals the count of the end-of-text token.
        tokens: Total number of training tokens, counting words and end-of-text tokens.
        distinct_tokens: Number of distinct training tokens.
    """

    vocabulary: Vocabulary
    log_probs: np.ndarray
    word_counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        *,
        text_column: str = "text",
        passes: int = 2,
        prior_pieces: float = 10_000,
    ) -> "SubwordModel":
        """Fit the model on the full text of every row, including duplicates.

        Null text is treated as empty.

        Args:
            passes: Number of EM iterations. With zero passes or no texts, the vocabulary's prior
                probabilities are used.
            prior_pieces: Strength of the vocabulary's prior, as a total pseudo-count of pieces.
        """
        texts_df = docs.select(docs[text_column].cast("string").alias("text"))
        counts_df = texts_df.mapInArrow(_count_words, "word binary, count bigint")
        counts_df = materialize(
            counts_df.groupBy("word").agg(F.sum("count").alias("count")), "words"
        )
        num_words, num_distinct = counts_df.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        num_docs = docs.count()

        log_probs = _to_log_probs(vocabulary.prior)
        for _ in range(passes):
            piece_counts = (
                _compute_expected_counts(counts_df, vocabulary, log_probs)
                + prior_pieces * vocabulary.prior
            )
            piece_counts[_END_TOKEN_ID] += num_docs
            log_probs = _to_log_probs(piece_counts)
        return cls(
            vocabulary,
            log_probs,
            counts_df,
            num_docs,
            num_words + num_docs,
            num_distinct + (num_docs > 0),
        )

    def baseline(self, counts: np.ndarray | int) -> np.ndarray:
        """Return the smoothed log10 probability of tokens seen ``counts`` times in training."""
        total = self.tokens + _SMOOTHING * (self.distinct_tokens + 1)
        return np.log10((counts + _SMOOTHING) / total)

    def scored(self, words_df: DataFrame) -> DataFrame:
        """Add per-occurrence score columns for each ``word``, given its training ``count``."""
        vocabulary = self.vocabulary
        log_probs = self.log_probs

        @F.arrow_udf("double")
        def log10_likelihood(words: pa.Array) -> pa.Array:
            lattices = (lattice for _, lattice in _iter_lattices(vocabulary, words))
            log_likelihoods = np.concatenate(
                [lattice.log_likelihoods(log_probs) for lattice in lattices]
            )
            return pa.array(log_likelihoods / math.log(10))

        unseen_score = float(self.baseline(0))
        return words_df.withColumns(
            {
                "n_known": (F.col("count") > 0).cast("double"),
                "base_score": F.log10(F.col("count") / _SMOOTHING + 1) + unseen_score,
                "score": log10_likelihood("word"),
            }
        )


def score_documents(
    docs: DataFrame,
    model: SubwordModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Score the full text of each document. The result does not depend on ``frequent_words``.

    Null text is treated as empty and scored as just the end-of-text token. Each input row produces
    one output row, even if its id is duplicated or null. Other columns are ignored, and empty input
    gives an empty result.

    Returns:
        ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), the baseline's
        ``base_score`` and the model's ``score`` (both log10 probabilities), and the model's
        per-token ``perplexity``.
    """
    texts_df = Corpus.of(docs, id_column, text_column).texts
    partial_df = materialize(
        _score_frequent_words(texts_df, model, frequent_words), "scores"
    )
    rare_words_df = partial_df.select("key", F.explode("rare_words").alias("word"))
    counts_df = (
        rare_words_df.select("word").distinct().join(model.word_counts, "word", "left")
    )
    word_scores_df = materialize(
        model.scored(counts_df.fillna({"count": 0})).drop("count"), "words"
    )
    rare_totals_df = (
        salted_join(rare_words_df, word_scores_df, ["word"], spread_by="key")
        .groupBy("key")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
    )

    def sum_partials(name: str, end_token_value: float) -> Column:
        return (
            F.col(name)
            + F.coalesce(f"rare_{name}", F.lit(0.0))
            + float(end_token_value)
        )

    totals_df = partial_df.join(rare_totals_df, "key", "left").select(
        "doc_id",
        (F.col("n_words") + 1).alias("n_tokens"),
        sum_partials("n_known", model.documents > 0).cast("long").alias("n_known"),
        sum_partials("base_score", model.baseline(model.documents)).alias("base_score"),
        sum_partials("score", model.log_probs[_END_TOKEN_ID] / math.log(10)).alias(
            "score"
        ),
    )
    return totals_df.withColumn("perplexity", F.expr("power(10, -score / n_tokens)"))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words of all texts and the row index of each word."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.binary())
    is_word = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_batch_slices(batch["text"], _TEXT_BYTES_PER_SLICE):
            words, _ = _split_words(batch["text"][chunk])
            yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])


def _to_log_probs(weights: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(weights / weights.sum())


def _iter_lattices(
    vocabulary: Vocabulary, words: pa.Array
) -> Iterator[tuple[slice, Lattice]]:
    for chunk in iter_batch_slices(words, _LATTICE_BYTES_PER_SLICE):
        yield chunk, Lattice(vocabulary, words[chunk].to_numpy(zero_copy_only=False))


def _compute_expected_counts(
    counts_df: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Run the E-step: compute the expected count of each piece over all words."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probs))
        for batch in batches:
            for chunk, lattice in _iter_lattices(vocabulary, batch["word"]):
                piece_counts += lattice.expected_counts(
                    log_probs, batch["count"][chunk].to_numpy()
                )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    partial_df = counts_df.mapInArrow(aggregate_partition, "piece bigint, uses double")
    totals = partial_df.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(log_probs)
    )


def _score_frequent_words(
    texts_df: DataFrame, model: SubwordModel, limit: int
) -> DataFrame:
    """Score frequent words with a broadcast lookup, and list ``rare_words`` for a later join."""
    short_words_df = model.word_counts.filter(
        F.length("word") <= _MAX_FREQUENT_WORD_BYTES
    )
    frequent_df = short_words_df.filter(
        F.col("count") > _get_count_at_rank(short_words_df, limit + 1)
    )
    broadcast_scores = texts_df.sparkSession.sparkContext.broadcast(
        model.scored(frequent_df).toArrow()
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = broadcast_scores.value.combine_chunks()
        for batch in batches:
            for rows in (
                batch[chunk]
                for chunk in iter_batch_slices(batch["text"], _TEXT_BYTES_PER_SLICE)
            ):
                words, row_indices = _split_words(rows["text"])
                lookup_indices = (
                    pc.index_in(words, lookup["word"]).fill_null(len(lookup)).to_numpy()
                )
                is_rare = lookup_indices == len(lookup)
                rare_offsets = np.searchsorted(
                    row_indices[is_rare], np.arange(len(rows) + 1)
                )
                columns = {
                    "key": rows["key"],
                    "doc_id": rows["doc_id"],
                    "n_words": np.bincount(row_indices, minlength=len(rows)),
                    "rare_words": pa.ListArray.from_arrays(
                        rare_offsets, words.filter(is_rare)
                    ),
                }
                for name in _SUM_COLUMNS:
                    values = np.append(lookup[name].to_numpy(), 0.0)[lookup_indices]
                    columns[name] = np.bincount(row_indices, values, len(rows)).astype(
                        float
                    )
                yield pa.record_batch(columns)

    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    sum_fields = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    schema = f"key bigint, doc_id {id_type}, n_words bigint, rare_words array<binary>, {sum_fields}"
    return texts_df.mapInArrow(score_partition, schema)


def _get_count_at_rank(counts_df: DataFrame, rank: int) -> int:
    """Return the count of the ``rank``-th most frequent word, or 0 if there are fewer words.

    A corpus of N tokens has at most ``sqrt(2 N)`` distinct counts, so the histogram is small.
    """
    histogram_df = counts_df.groupBy("count").agg(F.count("*").alias("words"))
    ranked_df = histogram_df.selectExpr(
        "count", "sum(words) OVER (ORDER BY count DESC) AS last_rank"
    )
    return (
        ranked_df.filter(F.col("last_rank") >= rank).agg(F.max("count")).first()[0] or 0
    )
