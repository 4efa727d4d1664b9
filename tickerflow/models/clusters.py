"""Cluster tickers with similar open-to-close price moves."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bit_xor,
    col,
    hypot,
    lit,
    struct,
    when,
    xxhash64,
)

from tickerflow.functions.scaling import feature_moments, standardize
from tickerflow.workspace import materialize

MIN_MOVES = 20
ATTEMPTS = 10
# After this many KMeans iterations, plain aggregations take over until the assignments converge.
MAX_ITERATIONS = 300
TICKERS_PER_TASK = 200_000


def move_profiles(moves: DataFrame) -> DataFrame:
    """Return the mean and population stddev of moves for tickers with at least ``MIN_MOVES``."""
    moments = feature_moments("move", "move")
    profiles_df = moves.groupBy("ticker").agg(F.count("*").alias("n"), *moments)
    return profiles_df.filter(col("n") >= MIN_MOVES).select(
        "ticker", col("move_mean").alias("mean_move"), "move_std"
    )


def cluster_profiles(
    profiles_df: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Run k-means on standardized profiles, adding ``cluster`` and ``distance`` to its centroid.

    No cluster is empty. With at most ``n_clusters`` distinct points, each gets its own cluster.
    """
    points_df, count = _standardize_profiles(materialize(profiles_df, "move-profiles"))
    distinct_points = points_df.select("x", "y").distinct().take(n_clusters + 1)
    centroids = (
        sorted(distinct_points)
        if len(distinct_points) <= n_clusters
        else _fit_centroids(points_df, count, n_clusters, seed)
    )
    assigned_df = points_df.withColumn(
        "nearest", _nearest_centroid(centroids or [(0, 0)])
    )
    return assigned_df.select(
        *profiles_df.columns, "nearest.cluster", "nearest.distance"
    )


def _nearest_centroid(centroids: list) -> Column:
    candidates = [
        struct(hypot(col("x") - float(x), col("y") - float(y)), lit(label))
        for label, (x, y) in enumerate(centroids)
    ]
    return array_min(array(*candidates)).cast("struct<distance double, cluster int>")


def _standardize_profiles(profiles_df: DataFrame) -> tuple[DataFrame, int]:
    axes = {"x": "mean_move", "y": "move_std"}
    moments = [
        column for axis, name in axes.items() for column in feature_moments(name, axis)
    ]
    stats = profiles_df.agg(F.count("*").alias("tickers"), *moments).first()
    scaled = {
        axis: standardize(name, lit(stats[f"{axis}_mean"]), lit(stats[f"{axis}_std"]))
        for axis, name in axes.items()
    }
    return profiles_df.withColumns(scaled), stats.tickers


def _fit_centroids(
    points_df: DataFrame, count: int, n_clusters: int, seed: int
) -> list:
    # Initialization samples per partition, so reproducibility needs fixed partitioning and order.
    partitioned_df = points_df.repartition(count // TICKERS_PER_TASK + 1, "ticker")
    features_df = partitioned_df.sortWithinPartitions("ticker").select(
        array_to_vector(array("x", "y")).alias("features")
    )
    for attempt in range(ATTEMPTS):
        kmeans = KMeans(
            k=n_clusters,
            seed=seed + attempt,
            initSteps=2 + attempt,
            tol=0.0,
            maxIter=MAX_ITERATIONS,
        )
        if centroids := _refine_centroids(
            points_df, kmeans.fit(features_df).clusterCenters()
        ):
            return centroids
    raise RuntimeError(
        f"Found no {n_clusters} non-empty clusters in {ATTEMPTS} attempts."
    )


def _refine_centroids(points_df: DataFrame, centroids: list) -> list | None:
    """Run Lloyd's algorithm until assignments repeat; return None if a cluster becomes empty."""
    cluster = col("nearest.cluster")
    seen_hashes = set()
    means = [
        array(*(avg(when(cluster == label, col(axis))) for axis in "xy"))
        for label in range(len(centroids))
    ]
    while True:
        assigned_df = points_df.withColumn("nearest", _nearest_centroid(centroids))
        assignment_hash, *centroids = assigned_df.agg(
            bit_xor(xxhash64("ticker", cluster)), *means
        ).first()
        if [None, None] in centroids:
            return None
        if assignment_hash in seen_hashes:
            return centroids
        seen_hashes.add(assignment_hash)
