"""Risk profiles: k-means clusters of assets by volatility and benchmark correlation."""

import warnings
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quotemill.schemas import INT, double_fields, struct
from quotemill.session import run_concurrently
from quotemill.sources.scratch import cached

PROFILES_SCHEMA = struct(
    cluster=INT,
    **double_fields(
        ["log_volatility", "correlation", "volatility_scale", "correlation_scale"]
    ),
)
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 200


def train(assets: DataFrame, model_dir: str, num_profiles: int = 5) -> None:
    """Cluster assets by ``volatility`` and ``correlation`` and save the centroids and scales.

    The features are log volatility and correlation, each scaled to unit variance. K-means runs with
    several seeds and the lowest-cost model is kept. Clusters are numbered in ascending order of
    mean volatility. ``model_dir`` must not exist yet.
    """
    features = F.log("volatility"), F.col("correlation")
    num_distinct, *stddevs = assets.agg(
        F.count_distinct(*features), *map(F.stddev_pop, features)
    ).first()
    scales = [stddev or 1.0 for stddev in stddevs]
    scaled_features = F.array(
        *[feature / scale for feature, scale in zip(features, scales)]
    )
    with cached(
        assets.withColumn("features", array_to_vector(scaled_features))
    ) as points:
        clusters = _fit_clusters(points, min(num_profiles, num_distinct)).groupBy(
            "prediction"
        )
        means = (
            clusters.agg(F.avg("volatility"), *map(F.avg, features))
            .drop("prediction")
            .collect()
        )
    rows = [
        (cluster, *centroid, *scales)
        for cluster, (_, *centroid) in enumerate(sorted(means), 1)
    ]
    assets.sparkSession.createDataFrame(rows, PROFILES_SCHEMA).write.parquet(model_dir)


def assign_clusters(assets: DataFrame, model_dir: str) -> DataFrame:
    """Add ``cluster``, the ID of the nearest saved centroid. New assets need no retraining."""
    profiles = (
        assets.sparkSession.read.schema(PROFILES_SCHEMA).parquet(model_dir).collect()
    )

    def distance_to(profile: Row) -> Column:
        return F.hypot(
            (F.log("volatility") - profile.log_volatility) / profile.volatility_scale,
            (F.col("correlation") - profile.correlation) / profile.correlation_scale,
        )

    distances = F.array(
        *[F.struct(distance_to(row), F.lit(row.cluster)) for row in profiles]
    )
    nearest = F.array_min(
        distances.cast("array<struct<distance: double, cluster: int>>")
    )
    return assets.withColumn("cluster", nearest["cluster"])


def _fit_clusters(points: DataFrame, k: int) -> DataFrame:
    if k < 2:
        return points.withColumn("prediction", F.lit(0))
    estimators = [
        KMeans(k=k, seed=seed, initSteps=4, maxIter=MAX_ITERATIONS) for seed in SEEDS
    ]
    models = run_concurrently(
        points.sparkSession, *[partial(kmeans.fit, points) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        warnings.warn(
            f"The profiles did not settle in {MAX_ITERATIONS} steps", stacklevel=2
        )
    return best_model.transform(points)
