"""Identify typical pacing styles by k-means clustering of ride pacing profiles."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.concurrency import run_concurrently
from pulsefold.plans.rides.points import RIDE_KEYS
from pulsefold.plans.rides.power import NUM_SEGMENTS
from pulsefold.workspace import materialize

_RIDES_PER_TASK = 200_000
_MIN_TASKS = 4


def cluster_pacing_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each ride with all ten segments in `profiles` to one of `num_clusters` clusters.

    The best of `num_runs` seeded runs is kept. Clusters are numbered in ascending order of starting
    relative power. `distance` is the Euclidean distance from a ride's profile to its centroid.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("segment", "relative_power"))
    )
    shapes = materialize(
        profiles.dropna(subset=["relative_power"])
        .groupBy(*RIDE_KEYS)
        .agg(sorted_segments["relative_power"].alias("shape"))
        .filter(F.array_size("shape") == NUM_SEGMENTS)
    )
    assignments = _assign_clusters(shapes, num_clusters, num_runs)
    shape, centroid = F.col("shape"), F.col("mean")
    clusters = assignments.groupBy("cluster_no").agg(
        F.count("*").alias("cluster_size"),
        F.array(*[F.avg(shape[i]) for i in range(NUM_SEGMENTS)]).alias("mean"),
    )
    distance = F.sqrt(sum((shape[i] - centroid[i]) ** 2 for i in range(NUM_SEGMENTS)))
    return assignments.join(F.broadcast(clusters), "cluster_no", "left").select(
        *RIDE_KEYS, "cluster_no", "cluster_size", distance.alias("distance")
    )


def _assign_clusters(shapes: DataFrame, num_clusters: int, num_runs: int) -> DataFrame:
    distinct_shapes = (
        shapes.select("shape").distinct().orderBy("shape").take(num_clusters + 1)
    )
    if len(distinct_shapes) <= num_clusters:
        # Spark's k-means fails when each shape is its own cluster, so rank the shapes directly.
        rank_terms = [
            (F.lit(row.shape) < F.col("shape")).cast("int") for row in distinct_shapes
        ]
        return shapes.withColumn("cluster_no", sum(rank_terms, F.lit(1)))

    vectors = shapes.withColumn("features", array_to_vector(F.col("shape")))
    # Initialization samples rows by position, so partition and sort them deterministically.
    num_partitions = max(_MIN_TASKS, math.ceil(shapes.count() / _RIDES_PER_TASK))
    train_df = vectors.repartition(num_partitions, *RIDE_KEYS).sortWithinPartitions(
        *RIDE_KEYS
    )
    fit_jobs = [
        partial(
            KMeans(k=num_clusters, initSteps=num_clusters, maxIter=100, seed=seed).fit,
            train_df,
        )
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(shapes.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    cluster_numbers = F.lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    return best_model.transform(vectors).withColumn(
        "cluster_no", cluster_numbers[F.col("prediction")]
    )
