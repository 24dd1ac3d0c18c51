"""Behavioural audience segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubloom.advertising.facts import delivery_count_aggs
from hubloom.runtime import materialize

BEHAVIOUR_FEATURES = ("impressions", "clicks", "sessions", "installs")


def aggregate_user_behaviour(
    impressions: DataFrame, actions: DataFrame, installs: DataFrame
) -> DataFrame:
    """Compute :data:`BEHAVIOUR_FEATURES` for each user with at least one impression."""
    session_counts = actions.groupBy("user_id").agg(
        F.count_distinct("session_start").alias("sessions")
    )
    install_counts = installs.groupBy("user_id").agg(
        F.count_distinct("install_timestamp").alias("installs")
    )
    return (
        impressions.groupBy("user_id")
        .agg(*delivery_count_aggs())
        .join(session_counts, "user_id", "left")
        .join(install_counts, "user_id", "left")
        .fillna(0, ["sessions", "installs"])
    )


def _log_scaled_features() -> list[Column]:
    """Log-scale the features so that a few very active accounts do not dominate the clusters."""
    return [F.log1p(name) for name in BEHAVIOUR_FEATURES]


def fit_centres(
    behaviour: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Fit up to ``num_clusters`` centres and return ``(cluster_id, centre)``, least active first.

    Users with identical counts are aggregated into one weighted point, so k-means iterates over
    far fewer rows than there are users.
    """
    points = materialize(behaviour.groupBy(*BEHAVIOUR_FEATURES).count(), "points")
    centres: list[list[float]] = []
    if not points.isEmpty():
        vectors = points.withColumn(
            "features", array_to_vector(F.array(*_log_scaled_features()))
        )
        kmeans = KMeans(
            k=num_clusters, weightCol="count", seed=seed, maxIter=50, tol=1e-3
        )
        fitted_centres = kmeans.fit(vectors).clusterCenters()
        centres = sorted((centre.tolist() for centre in fitted_centres), key=sum)
    indexed_centres = F.posexplode(F.lit(centres).cast("array<array<double>>"))
    return behaviour.sparkSession.range(0, 1, 1, 1).select(
        indexed_centres.alias("cluster_id", "centre")
    )


def assign_clusters(behaviour: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the nearest centre's ``cluster_id`` to any :func:`aggregate_user_behaviour` output."""
    distances = [
        F.struct(
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(_log_scaled_features(), centre)
            ).alias("distance"),
            F.lit(cluster_id).alias("cluster_id"),
        )
        for cluster_id, centre in centres.collect()
    ]
    nearest = F.array_min(
        F.array(*distances).cast("array<struct<distance:double,cluster_id:int>>")
    )
    return behaviour.withColumn("cluster_id", nearest["cluster_id"])
