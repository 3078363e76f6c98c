"""K-means clustering of bikes and stations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions import calendar, alias_columns
from spokewise.functions.numbers import dot, total
from spokewise.operators import bikes
from spokewise.scaling.checkpoints import materialize
from spokewise.scaling.moments import moments
from spokewise.session import run_concurrently

BIKE_FEATURES = ("total_trips", "avg_duration", "unique_stations", "subscriber_ratio")
HOUR_SHARES = tuple(f"h{hour:02d}" for hour in range(24))
MIN_DEPARTURES = 10
# K-means can converge to a poor local optimum, so keep the best of several initializations.
_INIT_MODES = ("k-means||", "k-means||", "random", "random")
_MAX_INITIALIZATIONS = 40
_KMEANS_PARAMS = {
    "weightCol": "weight",
    "predictionCol": "cluster",
    "maxIter": 100,
    "tol": 1e-3,
    # The block solver fails when initialization produces fewer than k centroids.
    "solver": "row",
}
_POINTS_PER_TASK = 200_000


@dataclass(frozen=True)
class Clustering:
    """The ``members`` with their ``cluster`` and ``distance``, and each cluster's feature means."""

    members: DataFrame
    centres: DataFrame


def cluster_bikes(trips: DataFrame, num_clusters: int = 4, seed: int = 0) -> Clustering:
    """Cluster bikes by their standardized usage profiles."""
    profiles = bikes.aggregate_usage(trips).select("bikeid", *bikes.profile_columns())
    profiles = materialize(profiles.select("bikeid", *BIKE_FEATURES).dropna())
    stats = moments(profiles, BIKE_FEATURES).first()
    z_scores = [
        (
            (F.col(name) - stats.means[i]) / math.sqrt(stats.covariances[i][i])
            if stats.varies[i]
            else F.lit(0.0)
        )
        for i, name in enumerate(BIKE_FEATURES)
    ]
    return k_means(profiles, BIKE_FEATURES, F.array(*z_scores), num_clusters, seed)


def cluster_stations(
    trips: DataFrame, num_clusters: int = 3, seed: int = 0
) -> Clustering:
    """Cluster stations by the hourly distribution of their weekday departures."""
    weekday_trips = trips.filter(
        F.col("from_station_id").isNotNull() & ~calendar.is_weekend("starttime")
    )
    hourly_counts = weekday_trips.groupBy(
        *alias_columns(station_id="from_station_id", hour=F.hour("starttime"))
    ).count()
    by_hour = F.array(
        *(total(F.when(F.col("hour") == hour, F.col("count"))) for hour in range(24))
    )
    stations = hourly_counts.groupBy("station_id").agg(
        *alias_columns(departures=F.sum("count"), by_hour=by_hour)
    )
    peak_hour = (F.array_position("by_hour", F.array_max("by_hour")) - 1).cast("int")
    shares = {
        name: F.col("by_hour")[hour] / F.col("departures")
        for hour, name in enumerate(HOUR_SHARES)
    }
    profiles = materialize(
        stations.filter(F.col("departures") >= MIN_DEPARTURES).select(
            "station_id", "departures", *alias_columns(peak_hour=peak_hour, **shares)
        )
    )
    clustering = k_means(
        profiles, HOUR_SHARES, F.array(*HOUR_SHARES), num_clusters, seed
    )
    return Clustering(clustering.members.drop(*HOUR_SHARES), clustering.centres)


def k_means(
    df: DataFrame,
    feature_cols: Sequence[str],
    point: Column,
    num_clusters: int,
    seed: int,
) -> Clustering:
    """Cluster a materialized ``df`` on ``point``, a double array built from ``feature_cols``."""
    weighted_df = df.groupBy(*feature_cols).agg(F.count("*").alias("weight"))
    num_points = weighted_df.count()
    vector = array_to_vector(point).alias("features")
    num_clusters = min(num_clusters, num_points)
    if num_clusters > 1:
        # Deterministic partitioning and row order make the initial centroids reproducible.
        points = weighted_df.repartition(
            math.ceil(num_points / _POINTS_PER_TASK), *feature_cols
        )
        points = materialize(
            points.sortWithinPartitions(*feature_cols).select(vector, "weight")
        )
        model = _fit_best_model(points, num_clusters, seed)
        assignments = model.transform(df.select("*", vector))
    else:
        assignments = df.withColumn("cluster", F.lit(0))

    means = (F.avg(name).alias(name) for name in feature_cols)
    centroids = materialize(
        assignments.groupBy("cluster").agg(F.count("*").alias("members"), *means)
    )
    delta = F.zip_with(point, "centre", lambda x, mean: x - mean)
    distance = F.sqrt(dot(delta, delta))
    # Safe to broadcast: there are few clusters, with one row each.
    centroid_coords = F.broadcast(centroids.select("cluster", point.alias("centre")))
    members = assignments.join(centroid_coords, "cluster")
    return Clustering(
        members.select(*df.columns, "cluster", distance.alias("distance")), centroids
    )


def _fit_best_model(points: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit several models and return the lowest-cost one with no empty clusters."""

    def fit(init_seed: int, mode: str) -> KMeansModel:
        return KMeans(
            k=num_clusters, initMode=mode, seed=init_seed, **_KMEANS_PARAMS
        ).fit(points)

    def has_no_empty_clusters(model: KMeansModel) -> bool:
        return sum(size > 0 for size in model.summary.clusterSizes) == num_clusters

    for base_seed in range(seed, seed + _MAX_INITIALIZATIONS, len(_INIT_MODES)):
        fit_jobs = (
            partial(fit, init_seed, mode)
            for init_seed, mode in enumerate(_INIT_MODES, base_seed)
        )
        if valid_models := list(
            filter(
                has_no_empty_clusters, run_concurrently(points.sparkSession, *fit_jobs)
            )
        ):
            # Round the cost so floating-point noise cannot break ties between equal clusterings.
            return min(
                valid_models,
                key=lambda model: float(f"{model.summary.trainingCost:.9g}"),
            )
    raise RuntimeError(
        f"none of {_MAX_INITIALIZATIONS} starts of k-means filled {num_clusters} clusters"
    )
