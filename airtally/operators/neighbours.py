"""Comparisons between neighbouring sites and between sensors at the same site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.balance import lookup_join, prefilter_by_keys
from airtally.config import PM10, PM25
from airtally.functions.numbers import weighted_mean
from airtally.functions.times import time_bucket_index
from airtally.operators.arrivals import has_sensor_hour_key, get_valid_readings
from airtally.operators.series import BLOCK_SECONDS
from airtally.operators.sites import (
    flatten_sites,
    explode_sensors,
    filter_sites_with_valid_coordinates,
    sensor_ids_for_pollutant,
)
from airtally.operators.spatial import (
    cluster_points_by_distance,
    explode_to_grid_points,
    find_nearest_neighbours,
    find_pairs_within_distance,
)
from airtally.operators.summaries import daily_summary
from airtally.scratch import checkpoint

# Relative tolerance for treating daily means as equal. Means of a stuck value differ by floating-point error.
_FLOAT_TOLERANCE = 1e-13


def nearest_sites(
    sites: DataFrame, k: int = 3, max_km: float = 5.0, pollutant: str = PM25
) -> DataFrame:
    """Find each site's ``k`` nearest neighbours within ``max_km``, among sites that measure the pollutant."""
    candidates = filter_sites_with_valid_coordinates(sites).filter(
        F.array_size(sensor_ids_for_pollutant(pollutant)) > 0
    )
    return find_nearest_neighbours(
        candidates.select("location_id", "lat", "lon").distinct(),
        "location_id",
        k,
        max_km,
    )


def group_colocated_sites(sites: DataFrame, link_km: float = 0.1) -> DataFrame:
    """Cluster sites by single linkage within ``link_km``. Each group's ID is its lowest ``location_id``."""
    points = (
        filter_sites_with_valid_coordinates(sites)
        .select("location_id", "lat", "lon")
        .distinct()
    )
    members = checkpoint(cluster_points_by_distance(points, "location_id", link_km))
    groups = members.groupBy("component").agg(
        F.min("location_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"], "location_id").drop("component")


def compute_daily_site_levels(
    hourly: DataFrame, sites: DataFrame, pollutant: str = PM25
) -> DataFrame:
    """Compute ``level``, the mean of all of a site's readings per UTC day, for sites with valid coordinates."""
    site_sensors = (
        explode_sensors(filter_sites_with_valid_coordinates(sites))
        .select("sensor_id", "location_id", "lat", "lon")
        .distinct()
    )
    return (
        daily_summary(hourly, pollutant)
        .join(site_sensors, "sensor_id")
        .groupBy("location_id", "lat", "lon", "utc_day")
        .agg(weighted_mean(F.col("mean_value"), F.col("n_readings")).alias("level"))
    )


def interpolate_daily_grid(
    hourly: DataFrame,
    sites: DataFrame,
    max_km: float = 25.0,
    points_per_degree: int = 10,
    pollutant: str = PM25,
) -> DataFrame:
    """Interpolate daily levels onto a grid by inverse distance weighting of the sites within ``max_km``.

    Each site is weighted by its inverse squared distance, with distance clamped to at least 1 km. Grid points are
    computed once per site. Rows are partially aggregated by grid point in the join task, so a grid point near
    many sites does not become a hot key.
    """
    levels = checkpoint(compute_daily_site_levels(hourly, sites, pollutant))
    grid_points = explode_to_grid_points(
        levels.select("lat", "lon").distinct(), max_km, points_per_degree
    )
    by_coord = levels.groupBy("lat", "lon", "utc_day").agg(
        F.count("*").alias("n_sites"), F.avg("level").alias("level")
    )
    weight = F.col("n_sites") / F.pow(F.greatest("km", F.lit(1.0)), 2)
    return (
        by_coord.join(grid_points, ["lat", "lon"])
        .groupBy("grid_y", "grid_x", "utc_day")
        .agg(
            F.sum("n_sites").alias("n_sites"),
            F.min("km").alias("nearest_km"),
            weighted_mean(F.col("level"), weight).alias("estimate"),
        )
    )


def compute_neighbour_agreement(
    hourly: DataFrame,
    sites: DataFrame,
    max_km: float = 10.0,
    min_days: int = 5,
    pollutant: str = PM25,
) -> DataFrame:
    """Compare daily levels for each pair of sites within ``max_km``, over the days on which both have data.

    Sites are joined by month, with each row holding a map of that month's levels. Pairs with no month in common
    are never generated, and each pair's days are partially aggregated in the join task.
    """
    site_months = (
        compute_daily_site_levels(hourly, sites, pollutant)
        .groupBy(
            "location_id", "lat", "lon", F.trunc("utc_day", "month").alias("month")
        )
        .agg(
            F.map_from_entries(F.collect_list(F.struct("utc_day", "level"))).alias(
                "levels"
            )
        )
    )
    common_days = (
        find_pairs_within_distance(
            checkpoint(site_months), "location_id", max_km, on=["month"]
        )
        .select(
            F.col("a.location_id").alias("location_a"),
            F.col("b.location_id").alias("location_b"),
            F.col("b.levels").alias("levels_b"),
            F.explode("a.levels").alias("day", "level_a"),
        )
        .withColumn("level_b", F.try_element_at("levels_b", "day"))
        .filter(F.col("level_b").isNotNull())
    )

    def has_variance(level_col: str) -> Column:
        return F.max(level_col) - F.min(level_col) > F.max(level_col) * _FLOAT_TOLERANCE

    correlation = F.try_divide(
        F.covar_pop("level_a", "level_b"),
        F.stddev_pop("level_a") * F.stddev_pop("level_b"),
    )
    pair_stats = common_days.groupBy("location_a", "location_b").agg(
        F.count("*").alias("n_days"),
        F.avg(F.abs(F.col("level_a") - F.col("level_b"))).alias("mean_abs_diff"),
        F.when(has_variance("level_a") & has_variance("level_b"), correlation).alias(
            "correlation"
        ),
    )
    return pair_stats.filter(F.col("n_days") >= min_days)


def fine_to_coarse_ratio(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute each site's ratio of mean PM2.5 to mean PM10, over the timestamps at which it has both.

    Most sites measure only one of the two. A cheap first pass finds the time blocks in which a site has rows for
    both, and only those readings are shuffled. Including the block in the join key also reduces sensor skew.
    """
    is_particulate = F.col("pollutant").isin(PM25, PM10)
    is_fine = F.when(is_particulate, F.col("pollutant") == PM25)
    block = time_bucket_index("datetime_from_utc", BLOCK_SECONDS).alias("block")

    site_sensors = (
        explode_sensors(flatten_sites(sites))
        .select("sensor_id", "location_id")
        .distinct()
    )
    sensor_blocks = (
        hourly.filter(has_sensor_hour_key() & is_particulate)
        .select("sensor_id", block, is_fine.alias("is_fine"))
        .distinct()
    )
    site_blocks = sensor_blocks.join(site_sensors, "sensor_id")
    has_both = F.bool_or("is_fine") & ~F.bool_and("is_fine")
    paired_blocks = (
        site_blocks.groupBy("location_id", "block")
        .agg(has_both.alias("both"))
        .filter("both")
    )
    join_keys = site_blocks.join(
        paired_blocks, ["location_id", "block"], "left_semi"
    ).drop("is_fine")
    join_keys = checkpoint(join_keys.distinct())

    prefiltered = prefilter_by_keys(
        hourly.select("*", block), join_keys.select("sensor_id", "block").distinct()
    )
    levels = (
        get_valid_readings(prefiltered, is_fine=is_fine)
        .select("*", block)
        .join(join_keys, ["sensor_id", "block"])
        .groupBy("location_id", "datetime_from_utc")
        .agg(
            F.avg(F.when(F.col("is_fine"), F.col("value"))).alias("fine"),
            F.avg(F.when(~F.col("is_fine"), F.col("value"))).alias("coarse"),
        )
    )
    return (
        levels.filter("fine is not null and coarse is not null")
        .groupBy("location_id")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("fine").alias("mean_pm25"),
            F.avg("coarse").alias("mean_pm10"),
        )
        .withColumn("ratio", F.try_divide("mean_pm25", "mean_pm10"))
    )
