"""Cluster streets by the shape of their daily traffic profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    max_by,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from crosswind.operators.readings import scores
from crosswind.parallel import run_concurrently
from crosswind.sources.scratch import materialize

_HOURS_PER_DAY = 24


def daily_profiles(traffic: DataFrame) -> DataFrame:
    """Return each street's 24 hourly mean scores, normalized to a mean of 1. Streets missing an hour are dropped."""
    hourly = (
        scores(traffic)
        .groupBy("street", F.hour("execution_time").alias("hour"))
        .agg(avg("score").alias("mean"))
    )
    curves = hourly.groupBy("street").agg(
        sort_array(collect_list(struct("hour", "mean")))["mean"].alias("curve")
    )
    daily_mean = aggregate("curve", lit(0.0), lambda acc, x: acc + x) / _HOURS_PER_DAY
    return (
        curves.withColumn("level", daily_mean)
        .filter((F.size("curve") == _HOURS_PER_DAY) & (col("level") > 0))
        .select(
            "street",
            (array_position("curve", array_max("curve")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("curve", lambda mean: mean / col("level")).alias("profile"),
        )
    )


def cluster_streets(
    traffic: DataFrame, num_clusters: int = 4, num_starts: int = 4
) -> DataFrame:
    """Cluster the daily profiles with k-means and return each street's distance to its cluster centroid."""
    assignments = _assign_clusters(
        materialize(daily_profiles(traffic)), num_clusters, num_starts
    )
    return _with_centroid_distance(assignments).select(
        "street", "peak_hour", "cluster_id", "distance"
    )


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    centroid = array(*[avg(col("profile")[hour]) for hour in range(_HOURS_PER_DAY)])
    centroids = assignments.groupBy("cluster_id").agg(centroid.alias("centre"))
    squared_diffs = zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # There is only one centroid per cluster, so they are safe to broadcast.
    return assignments.join(broadcast(centroids), "cluster_id").withColumn(
        "distance", distance
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, num_starts: int
) -> DataFrame:
    """Add ``cluster_id`` from the best of several random starts, as k-means can converge to a poor local optimum."""
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", lit(0))
    points = profiles.withColumn("features", array_to_vector(col("profile")))
    # An initialization step may sample only the most extreme outlier, so use more steps than clusters.
    kmeans = partial(
        KMeans,
        k=num_clusters,
        initSteps=2 * num_clusters,
        maxIter=100,
        predictionCol="cluster_id",
    )
    models = run_concurrently(
        points.sparkSession,
        [partial(kmeans(seed=seed).fit, points) for seed in range(num_starts)],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assignments = best_model.transform(points).drop("features")
    for cluster_id, size in enumerate(best_model.summary.clusterSizes):
        if not size:
            assignments = reseed_empty_cluster(assignments, cluster_id)
    return assignments


def reseed_empty_cluster(assignments: DataFrame, empty_cluster_id: int) -> DataFrame:
    """Reassign the profile farthest from its centroid, and all its duplicates, to an empty cluster."""
    farthest_profile = (
        _with_centroid_distance(assignments)
        .agg(max_by("profile", "distance"))
        .first()[0]
    )
    new_cluster_id = when(col("profile") == lit(farthest_profile), empty_cluster_id)
    return assignments.withColumn("cluster_id", coalesce(new_cluster_id, "cluster_id"))
