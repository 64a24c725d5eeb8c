"""K-means clustering of sensors."""

from __future__ import annotations

import logging
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.config import BACKFILL_RANGE, PM25, TimeRange
from airtally.functions.numbers import is_finite
from airtally.operators.arrivals import get_valid_readings
from airtally.operators.coverage import presence_pct
from airtally.operators.summaries import get_readings_with_local_time
from airtally.scratch import checkpoint

log = logging.getLogger(__name__)

# K-means can converge to a poor local optimum, so run it this many times and keep the lowest-cost model.
KMEANS_RESTARTS = 4

_POINTS_PER_TASK = 50_000


@dataclass(frozen=True)
class ShapeClusters:
    """Each sensor's cluster and distance to its centroid, plus the centroids (mean daily profiles) by cluster."""

    rows: DataFrame
    mean_shapes: dict[int, list[float]]


def cluster_by_level(
    hourly: DataFrame,
    k: int = 4,
    seed: int = 0,
    pollutant: str = PM25,
    min_readings: int = 24,
    time_range: TimeRange = BACKFILL_RANGE,
) -> DataFrame:
    """Cluster sensors on the z-scores of their mean, standard deviation and completeness."""
    sensor_stats = checkpoint(
        get_valid_readings(hourly, pollutant)
        .groupBy("sensor_id")
        .agg(
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("std_value"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") >= min_readings)
        .withColumn("presence_pct", presence_pct(F.col("n"), time_range))
        .drop("n")
    )
    feature_cols = ("mean_value", "std_value", "presence_pct")
    feature_stats = sensor_stats.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in feature_cols)
    ).first()
    z_scores = [
        (
            (F.col(name) - mean) / stddev
            if stddev and stddev > 1e-12 * abs(mean)
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(feature_cols, feature_stats)
    ]
    return assign_clusters(
        sensor_stats.withColumn("point", F.array(*z_scores)), k, seed
    ).drop("point")


def cluster_by_daily_shape(
    hourly: DataFrame, k: int = 4, seed: int = 0, pollutant: str = PM25
) -> ShapeClusters:
    """Cluster sensors with data for all 24 local hours on their hourly means, normalised by the profile's average."""
    profiles = checkpoint(
        get_readings_with_local_time(hourly, pollutant)
        .groupBy("sensor_id", F.hour("local_time").alias("hour"))
        .agg(F.count("*").alias("n"), F.avg("value").alias("mean"))
        .groupBy("sensor_id")
        .agg(
            F.sum("n").alias("n_readings"),
            F.avg("mean").alias("average"),
            F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"].alias(
                "means"
            ),
        )
        .filter(
            (F.array_size("means") == 24)
            & (F.col("average") > 0)
            & is_finite(F.col("average"))
        )
        .select(
            "sensor_id",
            "n_readings",
            F.transform("means", lambda mean: mean / F.col("average")).alias("point"),
        )
    )
    clustered = assign_clusters(profiles, k, seed)
    mean_shape = F.array(*(F.avg(F.col("point")[hour]) for hour in range(24)))
    centroids = checkpoint(clustered.groupBy("cluster").agg(mean_shape.alias("centre")))
    mean_shapes = dict(sorted(centroids.collect()))
    for cluster, shape in mean_shapes.items():
        log.info(
            "cluster %d has the mean shape %s",
            cluster,
            " ".join(f"{ratio:.2f}" for ratio in shape),
        )

    differences = F.zip_with("point", "centre", lambda value, mean: value - mean)
    distance = F.sqrt(
        F.aggregate(differences, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )
    joined = clustered.join(F.broadcast(centroids), "cluster")
    return ShapeClusters(
        joined.select("sensor_id", "n_readings", "cluster", distance.alias("distance")),
        mean_shapes,
    )


def assign_clusters(sensors: DataFrame, k: int, seed: int) -> DataFrame:
    """Add a ``cluster`` from 0 to ``k - 1`` based on each row's ``point``, a numeric feature array.

    Fewer than ``k`` clusters result only if there are fewer distinct points. K-means initialisation depends on
    partitioning and row order. Both are derived from the data alone, and floating-point summation error is
    rounded off, so a seed gives the same clusters on any number of executors.
    """
    rounded = F.transform("point", lambda coordinate: F.round(coordinate, 9))
    n_points, n_distinct = sensors.agg(F.count("*"), F.count_distinct(rounded)).first()
    k = min(k, n_distinct)
    if k <= 1:
        return sensors.withColumn("cluster", F.lit(0))

    with_features = sensors.withColumn("features", array_to_vector(rounded))
    repartitioned = with_features.repartition(
        math.ceil(n_points / _POINTS_PER_TASK), "sensor_id"
    )
    train_df = checkpoint(
        repartitioned.sortWithinPartitions("sensor_id").select("features")
    )

    def fit(restart: int) -> KMeansModel:
        kmeans = KMeans(
            k=k,
            seed=seed * KMEANS_RESTARTS + restart,
            initSteps=k,
            maxIter=100,
            predictionCol="cluster",
        )
        return kmeans.fit(train_df)

    with ThreadPoolExecutor(KMEANS_RESTARTS) as pool:
        inherit_properties = inheritable_thread_target(sensors.sparkSession)
        futures = [
            pool.submit(inherit_properties(fit), restart)
            for restart in range(KMEANS_RESTARTS)
        ]
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: round(model.summary.trainingCost / n_points, 9),
    )
    return best_model.transform(with_features).drop("features")
