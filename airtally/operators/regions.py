"""Spatial aggregation of pollution by region and grid cell, and detection of pollution events.

Readings are pre-aggregated to sensor-days or sensor-months before the join with sites, so a sensor
that belongs to many regions fans out a few summary rows rather than all of its readings.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.config import PM25, PM25_LIMIT
from airtally.functions.numbers import (
    exceeds_limit,
    round_for_comparison,
    weighted_mean,
)
from airtally.functions.times import period_labels
from airtally.operators.components import with_component
from airtally.operators.ranking import top_n_per_group
from airtally.operators.sites import (
    explode_sensors,
    filter_sites_with_valid_coordinates,
    map_regions_to_sensors,
)
from airtally.operators.summaries import daily_summary, summarise_months
from airtally.scratch import checkpoint


def region_report(
    hourly: DataFrame, sites: DataFrame, boxes: DataFrame, pollutant: str = PM25
) -> DataFrame:
    """Return each region's sensor count, reading count, mean and maximum by month, by year and overall."""
    sensor_periods = (
        summarise_months(hourly, pollutant)
        .withColumn(
            "period", F.explode(period_labels("month_start", "yyyy-MM", "yyyy"))
        )
        .groupBy("sensor_id", "period")
        .agg(*_combine_summary_aggregates())
    )
    by_region = sensor_periods.join(
        map_regions_to_sensors(sites, boxes), "sensor_id"
    ).groupBy("region_code", "period")
    return by_region.agg(
        F.count("*").alias("n_sensors"), *_combine_summary_aggregates()
    )


def find_most_polluted_days(
    hourly: DataFrame,
    sites: DataFrame,
    boxes: DataFrame,
    n: int = 10,
    pollutant: str = PM25,
) -> DataFrame:
    """Return the ``n`` days with the highest mean for each region and year, weighting sensors equally."""
    region_days = (
        daily_summary(hourly, pollutant)
        .join(map_regions_to_sensors(sites, boxes), "sensor_id")
        .groupBy("region_code", "utc_day")
        .agg(F.count("*").alias("n_sensors"), F.avg("mean_value").alias("region_mean"))
        .withColumn("utc_year", F.year("utc_day"))
    )
    top_days = top_n_per_group(
        region_days,
        ["region_code", "utc_year"],
        [round_for_comparison("region_mean").desc(), "utc_day"],
        n,
    )
    return top_days.select(
        "region_code", "utc_year", "position", "utc_day", "n_sensors", "region_mean"
    )


def compute_monthly_grid(
    hourly: DataFrame,
    sites: DataFrame,
    cell_degrees: float = 0.5,
    pollutant: str = PM25,
) -> DataFrame:
    """Compute the monthly mean for each grid cell, keyed by the cell's south-west corner."""
    sensor_cells = _map_sensors_to_cells(
        sites,
        cell_lat=F.floor(F.col("lat") / cell_degrees) * cell_degrees,
        cell_lon=F.floor(F.col("lon") / cell_degrees) * cell_degrees,
    )
    by_cell = (
        summarise_months(hourly, pollutant)
        .join(sensor_cells, "sensor_id")
        .groupBy("cell_lat", "cell_lon", "month_start")
    )
    return by_cell.agg(
        F.count("*").alias("n_sensors"), *_combine_summary_aggregates()
    ).drop("max_value")


def detect_pollution_events(
    hourly: DataFrame,
    sites: DataFrame,
    cells_per_degree: int = 8,
    pollutant: str = PM25,
    limit: float = PM25_LIMIT,
) -> DataFrame:
    """Group polluted cell-days adjacent in space and time into events, each keyed by its minimum (day, y, x)."""
    sensor_cells = _map_sensors_to_cells(
        sites,
        cell_y=F.floor(F.col("lat") * cells_per_degree).cast("int"),
        cell_x=F.floor(F.col("lon") * cells_per_degree).cast("int"),
    )
    # Row-major node ids put each neighbour at a constant offset. A padding cell at the end of each
    # row prevents wraparound into the next row.
    grid_width = 360 * cells_per_degree + 2
    node_id = (
        F.unix_date("utc_day").cast("bigint") * grid_width + F.col("cell_y")
    ) * grid_width + F.col("cell_x")
    neighbour_offsets = [
        (dt * grid_width + dy) * grid_width + dx
        for dt, dy, dx in product((-1, 0, 1), repeat=3)
    ]

    polluted_cell_days = checkpoint(
        daily_summary(hourly, pollutant)
        .join(sensor_cells, "sensor_id")
        .groupBy("utc_day", "cell_y", "cell_x")
        .agg(weighted_mean(F.col("mean_value"), F.col("n_readings")).alias("level"))
        .filter(exceeds_limit("level", limit))
        .withColumn("node", node_id)
    )
    candidate_edges = polluted_cell_days.withColumn(
        "step", F.explode(F.lit([offset for offset in neighbour_offsets if offset > 0]))
    )
    edges = candidate_edges.select(
        F.col("node").alias("a"), (F.col("node") + F.col("step")).alias("b")
    ).join(polluted_cell_days.select(F.col("node").alias("b")), "b", "left_semi")
    return (
        with_component(polluted_cell_days, edges)
        .groupBy("component")
        .agg(
            F.min("utc_day").alias("first_day"),
            F.min_by("cell_y", "node").alias("cell_y"),
            F.min_by("cell_x", "node").alias("cell_x"),
            F.max("utc_day").alias("last_day"),
            F.count("*").alias("n_cell_days"),
            F.max("level").alias("peak_mean"),
        )
        .drop("component")
    )


def _combine_summary_aggregates() -> list[Column]:
    """Return aggregates that roll up summary rows, equivalent to aggregating the underlying readings."""
    return [
        F.sum("n_readings").alias("n_readings"),
        weighted_mean(F.col("mean_value"), F.col("n_readings")).alias("mean_value"),
        F.max("max_value").alias("max_value"),
    ]


def _map_sensors_to_cells(sites: DataFrame, **cell_cols: Column) -> DataFrame:
    """Return distinct (sensor, grid cell) pairs, based on the coordinates of the sites that list each sensor."""
    return (
        explode_sensors(filter_sites_with_valid_coordinates(sites))
        .withColumns(cell_cols)
        .select("sensor_id", *cell_cols)
        .distinct()
    )
