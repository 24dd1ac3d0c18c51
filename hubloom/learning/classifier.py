"""Persisted logistic regression over hashed features, shared by all binary classifiers."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from math import ceil

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubloom.operators.rows import union_all
from hubloom.runtime import materialize
from hubloom.sources import files

logger = logging.getLogger(__name__)

_SCORE_BINS = 10_000

# Every task returns a full gradient per iteration, so small partitions are not worth the overhead.
_MIN_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class EvaluationMetrics:
    """Binary classification metrics. A metric is None if it is undefined for the evaluated rows."""

    rows: int
    positives: int
    mean_prediction: float | None
    area_under_roc: float | None


@dataclass(frozen=True)
class Classifier:
    """Predicts a boolean ``outcome`` from categorical ``features``.

    Feature hashing needs no vocabulary, so the model size is independent of id cardinality, and
    unseen ids and nulls contribute nothing to a prediction.

    Attributes:
        prediction: the name of the output probability column.
        shrinkage: the L2 regularization strength, as the inverse variance of the prior on each
            weight. It keeps the weights of rare values near zero.
        hash_size: the dimension of the hashed feature vector.
    """

    features: Sequence[str]
    outcome: str
    prediction: str
    shrinkage: float = 10.0
    hash_size: int = 2**16
    max_iterations: int = 30

    def fit(self, examples: DataFrame, path: str) -> None:
        """Train on ``examples`` and save the model under ``path``, which must not be in use.

        Identical examples are aggregated into weighted rows, so training iterates over distinct
        value combinations rather than events. One featureless pseudo-example per class, with
        weight 0.5, keeps the model defined when the data is empty or has only one class.
        """
        weight = F.expr("double(count(*)) AS weight")
        weighted_df = examples.groupBy(*self.features, self.outcome).agg(weight)
        prior_df = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
            f"id = 1 AS {self.outcome}", "0.5D AS weight"
        )
        train_df = materialize(union_all([weighted_df, prior_df]), "training")
        total_weight, num_rows = train_df.agg(F.sum("weight"), F.count("*")).first()
        train_df = train_df.coalesce(ceil(num_rows / _MIN_ROWS_PER_TASK))
        hasher = FeatureHasher(
            inputCols=list(self.features),
            categoricalCols=list(self.features),
            outputCol="features",
            numFeatures=self.hash_size,
        )
        regression = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=self.shrinkage / total_weight,
            standardization=False,
            maxIter=self.max_iterations,
            tol=1e-4,
        )
        label = F.col(self.outcome).cast("double")
        labelled_df = hasher.transform(train_df).withColumn("label", label)
        PipelineModel([hasher, regression.fit(labelled_df)]).save(f"{path}/model")

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Add the probability predicted by the model saved under ``path``."""
        scored_df = PipelineModel.load(f"{path}/model").transform(df)
        probability = vector_to_array("probability")[1]
        return scored_df.select(*df.columns, probability.alias(self.prediction))

    def accuracy(self, scored_df: DataFrame) -> EvaluationMetrics:
        """Compute evaluation metrics. ROC AUC uses a fixed-size histogram to avoid sorting rows."""
        bins = (
            scored_df.groupBy(
                F.floor(F.col(self.prediction) * _SCORE_BINS).alias("bin")
            )
            .agg(F.count("*"), F.count_if(self.outcome), F.sum(self.prediction))
            .collect()
        )
        positives = negatives = 0
        concordant_pairs = score_sum = 0.0
        for _, bin_size, bin_positives, bin_score_sum in sorted(bins):
            concordant_pairs += bin_positives * (
                negatives + (bin_size - bin_positives) / 2
            )
            positives = positives + bin_positives
            negatives = negatives + bin_size - bin_positives
            score_sum += bin_score_sum
        num_rows = positives + negatives
        num_pairs = positives * negatives
        mean = score_sum / num_rows if num_rows else None
        auc = concordant_pairs / num_pairs if num_pairs else None
        return EvaluationMetrics(num_rows, positives, mean, auc)

    def backtest(
        self, train_df: DataFrame, test_df: DataFrame, key: str, path: str
    ) -> DataFrame:
        """Fit on ``train_df``, score ``test_df`` with the saved model and save metrics with it."""
        self.fit(train_df, path)
        scores = self.score(test_df, path).select(key, self.outcome, self.prediction)
        scores = materialize(scores, "scores")
        metrics = self.accuracy(scores)
        logger.info("%s: %s", self.prediction, metrics)
        files.write_text_atomically(
            train_df.sparkSession, f"{path}/accuracy.json", json.dumps(asdict(metrics))
        )
        return scores
