"""K-means clustering of symbols by volatility and news volume."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.defaults import MIN_ROWS
from closecall.session import materialize

NUM_CLUSTERS = 5

_CLUSTER_FEATURES = {"mean_vol": "vol_20d", "mean_articles": "articles_1d"}
_MAX_ITERATIONS = 300

# Clustering has converged when at most this fraction of symbols is closer to another cluster's mean.
_MAX_MISASSIGNED_FRACTION = 0.005

Centroid = list[float]


def aggregate_symbol_features(df: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Compute mean volatility and daily article count for each symbol with at least ``min_rows`` prepared rows."""
    means = [
        F.avg(feature).alias(alias) for alias, feature in _CLUSTER_FEATURES.items()
    ]
    symbol_features = df.groupBy("symbol").agg(F.count("*").alias("n_rows"), *means)
    return symbol_features.where(F.col("n_rows") >= min_rows).drop("n_rows")


def cluster_symbols(
    df: DataFrame, k: int = NUM_CLUSTERS, min_rows: int = MIN_ROWS, seed: int = 7
) -> DataFrame:
    """Return each symbol's aggregated features and its k-means ``cluster``, fitted on standardized values.

    No cluster is empty; there are fewer than ``k`` only if there are fewer distinct points. Clusters
    are numbered in ascending order of volatility.
    """
    symbol_features = materialize(aggregate_symbol_features(df, min_rows))
    points = symbol_features.withColumn("point", _standardize_features(symbol_features))
    centroids = [row["point"] for row in points.select("point").distinct().take(k + 1)]
    if len(centroids) > k:
        vectors = points.select(array_to_vector("point").alias("features"))
        model = KMeans(k=k, maxIter=_MAX_ITERATIONS, seed=seed).fit(vectors)
        centroids = _refine_centroids(
            points, [centroid.tolist() for centroid in model.clusterCenters()], k
        )
    cluster = _nearest_centroid(sorted(centroids))["cluster"] if centroids else F.lit(0)
    return points.select("symbol", *_CLUSTER_FEATURES, cluster.alias("cluster"))


def _standardize_features(symbol_features: DataFrame) -> Column:
    moments = symbol_features.agg(
        *[
            F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
            for name in _CLUSTER_FEATURES
        ]
    ).first()
    z_scores = [
        (F.col(name) - mean) / std if std else F.lit(0.0)
        for name, (mean, std) in zip(_CLUSTER_FEATURES, moments)
    ]
    return F.array(*z_scores)


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct of the squared ``distance`` to a point's nearest centroid and that centroid's ``cluster``."""

    def build_candidate(cluster: int, centroid: Centroid) -> Column:
        distance = sum(
            F.pow(F.col("point")[axis] - value, 2)
            for axis, value in enumerate(centroid)
        )
        return F.struct(distance.alias("distance"), F.lit(cluster).alias("cluster"))

    return F.array_min(
        F.array(
            *[
                build_candidate(cluster, centroid)
                for cluster, centroid in enumerate(centroids)
            ]
        )
    )


def _refine_centroids(
    points: DataFrame, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Run Lloyd iterations until the centroids give ``k`` non-empty, converged clusters.

    Spark's k-means guarantees neither. An empty cluster is reinitialized at the point farthest from any centroid.
    """
    mean_point = F.array(
        *[F.avg(F.col("point")[axis]) for axis in range(len(_CLUSTER_FEATURES))]
    )
    for _ in range(_MAX_ITERATIONS):
        cluster = _nearest_centroid(centroids)["cluster"]
        means = [
            mean
            for _, mean in sorted(points.groupBy(cluster).agg(mean_point).collect())
        ]
        if len(means) < k:
            means.append(
                points.agg(
                    F.max_by("point", _nearest_centroid(means)["distance"])
                ).first()[0]
            )
        elif (
            points.agg(
                F.avg((cluster != _nearest_centroid(means)["cluster"]).cast("double"))
            ).first()[0]
            <= _MAX_MISASSIGNED_FRACTION
        ):
            return centroids
        centroids = means
    raise RuntimeError(f"The clusters did not settle within {_MAX_ITERATIONS} passes")
