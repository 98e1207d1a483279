"""K-means clustering of securities by volatility and trading volume."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_set,
    lag,
    lit,
    log,
    median,
    stddev_pop,
    struct,
    try_divide,
)

from foliomill.analytics.prices import (
    ROUNDING_TOLERANCE,
    get_daily_bars,
    security_window,
)
from foliomill.learning.outcome import TrainingResult, report_training_result
from foliomill.storage import StoragePath
from foliomill.workspace import checkpoint_with_metrics

FEATURES = ("median_move", "mean_log_volume")
MIN_DAYS = 20

_MODEL_FILE = "clusters.json"


@dataclass(frozen=True)
class Clustering:
    """Feature scaling parameters and the cluster centroids in standardised units."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    def point(self) -> list[Column]:
        """Return the standardised feature columns."""
        return [
            (col(name) - mean) * scale
            for name, mean, scale in zip(FEATURES, self.means, self.scales)
        ]

    def nearest(self) -> Column:
        """Return each row's nearest centroid as a struct of squared ``distance`` and ``cluster_id``."""
        candidates = [
            struct(
                sum(
                    (feature - coordinate) ** 2
                    for feature, coordinate in zip(self.point(), centroid)
                ).alias("distance"),
                lit(cluster_id).alias("cluster_id"),
            )
            for cluster_id, centroid in enumerate(self.centres)
        ]
        return array_min(array(*candidates))


def train_cluster_model(
    quotes: DataFrame, model_dir: str, num_clusters: int = 4, seed: int = 1
) -> TrainingResult:
    """Cluster the securities with enough history, and save the centroids and scaling parameters to ``model_dir``."""
    feature_stats = [array(*map(agg_func, FEATURES)) for agg_func in (avg, stddev_pop)]
    features_df, [count, means, stddevs] = checkpoint_with_metrics(
        compute_security_features(quotes), F.count("*"), *feature_stats
    )
    if not count:
        assignments = features_df.withColumn("cluster_id", lit(0))
        return report_training_result(
            "security clusters", assignments, {"unexplained_share": None}
        )

    scaler = Clustering(
        means,
        [1 / stddev if stddev > ROUNDING_TOLERANCE else 0.0 for stddev in stddevs],
        [],
    )
    model = _fit(features_df, scaler, num_clusters, seed)
    (StoragePath(quotes.sparkSession, model_dir) / _MODEL_FILE).write_text(
        json.dumps(asdict(model))
    )
    nearest = model.nearest()
    total_sum_of_squares = F.sum(sum(feature**2 for feature in model.point()))
    unexplained_share = features_df.agg(
        try_divide(F.sum(nearest["distance"]), total_sum_of_squares)
    ).first()[0]
    assignments = features_df.withColumn("cluster_id", nearest["cluster_id"])
    return report_training_result(
        "security clusters", assignments, {"unexplained_share": unexplained_share}
    )


def assign_clusters(quotes: DataFrame, model_dir: str) -> DataFrame:
    """Assign each security to the nearest centroid of a saved model."""
    model_json = (StoragePath(quotes.sparkSession, model_dir) / _MODEL_FILE).read_text()
    return compute_security_features(quotes).withColumn(
        "cluster_id", Clustering(**json.loads(model_json)).nearest()["cluster_id"]
    )


def compute_security_features(quotes: DataFrame) -> DataFrame:
    """Compute each security's median absolute log return (robust to mistyped prices) and mean log volume."""
    bars = get_daily_bars(quotes.filter(col("cod") != ""), ["prcfchmt", "voltot"])
    abs_log_return = F.abs(
        log(col("prcfchmt") / lag("prcfchmt").over(security_window()))
    )
    features_df = (
        bars.withColumn("move", abs_log_return)
        .groupBy("cod")
        .agg(
            median("move").alias("median_move"),
            avg(log("voltot")).alias("mean_log_volume"),
            F.count("*").alias("days"),
        )
    )
    return features_df.filter(col("days") >= MIN_DAYS).drop("days")


def _fit(
    features_df: DataFrame, scaler: Clustering, num_clusters: int, seed: int
) -> Clustering:
    if not any(scaler.scales):
        return replace(scaler, centres=[[0.0] * len(FEATURES)])
    scaled_df = features_df.select(
        array_to_vector(array(*scaler.point())).alias("features")
    )
    centroids = (
        KMeans(k=num_clusters, seed=seed, tol=0.01).fit(scaled_df).clusterCenters()
    )
    return _fill_empty_clusters(
        features_df,
        replace(scaler, centres=sorted(c.tolist() for c in centroids)),
        num_clusters,
    )


def _fill_empty_clusters(
    features_df: DataFrame, model: Clustering, num_clusters: int
) -> Clustering:
    """Add the farthest points as new centroids when duplicate points leave k-means with too few clusters."""
    while True:
        nearest = model.nearest()
        candidate = struct(
            nearest["distance"].alias("distance"), array(*model.point()).alias("point")
        )
        assigned_ids, farthest = features_df.agg(
            collect_set(nearest["cluster_id"]), F.max(candidate)
        ).first()
        if (
            len(assigned_ids) == num_clusters
            or farthest["distance"] <= ROUNDING_TOLERANCE**2
        ):
            return model
        active_centroids = [
            model.centres[cluster_id] for cluster_id in sorted(assigned_ids)
        ]
        model = replace(model, centres=[*active_centroids, farthest["point"]])
