"""Cluster coins by market cap, turnover and daily range."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions.measures import has_multiple_values
from ratelake.session import materialize

FEATURES = ("log_cap", "log_turnover", "log_range")

# k-means can converge to a local optimum. Restart while unexplained variance exceeds this fraction.
_POOR_FIT_THRESHOLD = 0.45
_MAX_INITIALIZATIONS = 4


def build_coin_features(refined: DataFrame) -> DataFrame:
    """Average the logs of market cap, turnover and high-to-low ratio over each coin's valid rows."""
    market_cap = F.col("market_cap")
    volume = F.col("volume_exchanged")
    high = F.col("highest_rate")
    low = F.col("lowest_rate")
    valid_df = refined.filter(
        (market_cap > 0) & (volume > 0) & (low > 0) & (high > low)
    )
    log_features = (F.log(market_cap), F.log(volume / market_cap), F.log(high / low))
    return valid_df.groupBy("coin_name").agg(
        *(
            F.avg(feature).alias(name)
            for name, feature in zip(FEATURES, log_features, strict=True)
        )
    )


def segment_coins(
    refined: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Add a `cluster` to the `build_coin_features` output using k-means on standardized features.

    Clusters are numbered from 0 by descending market cap, so reruns are easy to compare.
    """
    coins_df = materialize(build_coin_features(refined))
    moments = (
        F.struct(F.avg(name), F.when(has_multiple_values(name), F.stddev_pop(name)))
        for name in FEATURES
    )
    feature_stats = coins_df.agg(*moments).first()
    if all(stddev is None for _, stddev in feature_stats):
        return coins_df.withColumn("cluster", F.lit(0))

    standardized = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
    )
    features_df = coins_df.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    num_varying_features = sum(stddev is not None for _, stddev in feature_stats)
    model = _fit_best_kmeans(
        features_df,
        num_clusters,
        seed,
        total_variance=num_varying_features * coins_df.count(),
    )
    centroids_by_cap = sorted(
        enumerate(model.clusterCenters()), key=lambda centroid: -centroid[1][0]
    )
    cluster_id = (
        F.array_position(
            F.lit([index for index, _ in centroids_by_cap]), F.col("prediction")
        )
        - 1
    )
    return model.transform(features_df).select(
        "coin_name", *FEATURES, cluster_id.cast("int").alias("cluster")
    )


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, seed: int, total_variance: float
) -> KMeansModel:
    models = []
    for attempt in range(_MAX_INITIALIZATIONS):
        models.append(
            KMeans(k=num_clusters, seed=seed + attempt, maxIter=60, tol=0.005).fit(
                features_df
            )
        )
        if models[-1].summary.trainingCost <= _POOR_FIT_THRESHOLD * total_variance:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
