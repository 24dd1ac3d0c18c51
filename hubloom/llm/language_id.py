"""Language identification by logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts, and the weights are fitted on a bounded
sample using iterative parameter mixing: in each epoch, shards of the sample run FTRL in parallel
from the same state, and Spark averages their updates (McDonald, Hall and Mann, "Distributed
training strategies for the structured perceptron", 2010). Part of the sample is held out to
calibrate the probabilities.
"""

import math
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubloom.llm.batches import iter_strings
from hubloom.llm.char_ngrams import NgramHasher, TfIdf, SparseVector
from hubloom.llm.expressions import deterministic_uniform
from hubloom.llm.ftrl import FtrlOptimiser, fit_temperature, log_softmax
from hubloom.runtime import materialize

UNDETERMINED = "und"

# Value of the bias feature, whose weights are the intercepts. Comparable to a strong n-gram's value.
_BIAS_FEATURE_VALUE = 0.1

_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a language classifier.

    Attributes:
        examples_per_language: Maximum number of distinct texts per language used to fit the
            weights and the temperature. Texts are sampled by hash and are not truncated.
        calibration_every: Every n-th example is held out for temperature calibration.
        shard_examples: Approximate number of examples per task in each epoch.
        epochs: Number of passes over the training examples.
        optimiser: Learning rate and elastic net regularisation settings.
        hasher: Character n-gram feature hasher.
    """

    examples_per_language: int = 4000
    calibration_every: int = 8
    shard_examples: int = 1000
    epochs: int = 2
    optimiser: FtrlOptimiser = FtrlOptimiser()
    hasher: NgramHasher = field(default_factory=NgramHasher)


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted classifier, bounded in size by the hash space times the number of languages."""

    languages: tuple[str, ...]
    features: TfIdf
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: Column) -> Column:
        """Return a struct of the top language (``lang_pred``) and its probability (``score``).

        Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if
        the model has no languages. Ties go to the first language in sort order.
        """

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def classify(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(map(self._likeliest, iter_strings(texts))), _PREDICTION_TYPE
            )

        return classify(text.cast("string"))

    def vector(self, text: str) -> SparseVector:
        """Return the text's TF-IDF vector with the bias feature prepended."""
        indices, values = self.features.vector(text)
        return np.append(0, indices), np.append(_BIAS_FEATURE_VALUE, values)

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated logit for each language."""
        indices, values = self.vector(text)
        return values @ self.weights.take(indices, axis=0)

    def _likeliest(self, text: str) -> tuple[str, float]:
        if not (self.languages and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        probs = np.exp(log_softmax(self.logits(text) / self.temperature))
        return self.languages[probs.argmax()], float(probs.max())


def fit_classifier(
    docs: DataFrame,
    config: TrainingConfig | None = None,
    *,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageClassifier:
    """Fit a classifier on the labelled rows whose text contains at least one letter.

    If there are no such rows, the returned model has no languages.
    """
    config = config or TrainingConfig()
    labelled_df = docs.select(
        docs[text_column].cast("string").alias("text"),
        docs[label_column].cast("string").alias("lang"),
    ).filter(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    tfidf = TfIdf.fit(labelled_df, config.hasher)
    distinct_count = F.approx_count_distinct(F.xxhash64("text"))
    counts = dict(sorted(labelled_df.groupBy("lang").agg(distinct_count).collect()))
    model = LanguageClassifier(
        tuple(counts), tfidf, np.zeros((len(tfidf.idf), len(counts)))
    )
    if not counts:
        return model
    examples_df = _sample_per_language(
        labelled_df, counts, config.examples_per_language
    )
    is_held_out = F.col("number") % config.calibration_every == 0
    trained_model = _train_weights(model, examples_df.filter(~is_held_out), config)
    return _calibrate_temperature(trained_model, examples_df.filter(is_held_out))


def _train_weights(
    model: LanguageClassifier, examples_df: DataFrame, config: TrainingConfig
) -> LanguageClassifier:
    num_shards = max(1, math.ceil(examples_df.count() / config.shard_examples))
    shards = examples_df.withColumn(
        "shard", F.pmod(F.hash("draw"), num_shards)
    ).groupBy("shard")
    state = np.zeros((len(model.weights), 2, len(model.languages)))

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        local_state = state.copy()
        for text, label in zip(iter_strings(shard["text"]), shard["label"].to_pylist()):
            config.optimiser.learn(local_state, model.vector(text), label)
        indices = np.flatnonzero(local_state != state)
        return pa.table(
            {"cell": indices, "change": local_state.flat[indices] - state.flat[indices]}
        )

    for _ in range(config.epochs):
        deltas_df = shards.applyInArrow(train_shard, "cell bigint, change double")
        totals = (
            deltas_df.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
        )
        state.flat[totals["cell"].to_numpy()] += (
            totals["change"].to_numpy() / num_shards
        )
    return replace(model, weights=config.optimiser.weights(state))


def _calibrate_temperature(
    model: LanguageClassifier, examples_df: DataFrame
) -> LanguageClassifier:
    @F.arrow_udf("array<double>")
    def compute_logits(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(model.logits, iter_strings(texts))), pa.list_(pa.float64())
        )

    scored = examples_df.select(
        "label", compute_logits("text").alias("logits")
    ).toArrow()
    if not len(scored):
        return model
    logits = np.stack(scored["logits"].to_numpy())
    return replace(
        model, temperature=fit_temperature(logits, scored["label"].to_numpy())
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_per_language(
    labelled_df: DataFrame, counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language, with ``label`` and 1-based ``number``."""
    sampling_rates = pa.table(
        {
            "lang": list(counts),
            "label": range(len(counts)),
            "rate": [limit / count for count in counts.values()],
        }
    )
    sampled_df = (
        labelled_df.join(
            F.broadcast(labelled_df.sparkSession.createDataFrame(sampling_rates)),
            "lang",
        )
        .withColumn("draw", deterministic_uniform("text"))
        .filter("draw < rate")
        .select("label", "draw", "text")
        .distinct()
        .withColumn(
            "number", F.row_number().over(Window.partitionBy("label").orderBy("draw"))
        )
    )
    return materialize(sampled_df.filter(F.col("number") <= limit), "examples")


def identify_languages(
    docs: DataFrame,
    model: LanguageClassifier,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text.

    Rows are classified independently, even if their ids are duplicated or null. Empty input gives
    an empty result. See :meth:`LanguageClassifier.predict` for null and empty texts and for ties.
    """
    prediction = model.predict(docs[text_column]).alias("prediction")
    return docs.select(docs[id_column].alias("doc_id"), prediction).select(
        "doc_id", "prediction.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageClassifier,
    *,
    min_score: float = 0.5,
    languages: list[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, preserving all columns.

    Texts that are null or contain no letters are always dropped. If the model has no languages,
    it cannot classify the remaining rows, so they are all kept.

    Args:
        languages: Languages to keep. Defaults to all of the model's languages.
    """
    if not model.languages:
        return docs.filter(_has_letter(docs[text_column]))
    prediction = model.predict(docs[text_column])
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages) if languages is None else languages
    )
    return docs.filter(
        is_allowed & (prediction["score"] > 0) & (prediction["score"] >= min_score)
    )
