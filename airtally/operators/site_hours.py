"""Hourly readings aggregated by site and pivoted to one column per pollutant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.balance import broadcast_if_small
from airtally.config import POLLUTANTS
from airtally.functions.times import SECONDS_PER_HOUR, time_bucket_start
from airtally.operators.arrivals import get_valid_readings
from airtally.operators.sites import flatten_sites, explode_sensors

_SITE_ATTRIBUTE_COLUMNS = ("location_name", "country_code", "lat", "lon")


def site_hours(
    hourly: DataFrame, sites: DataFrame, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Return site attributes and the mean of each pollutant for every site and UTC hour with a valid reading.

    A sensor contributes to every site that lists it, under any name. The reading's pollutant determines its column.
    """
    sensor_sites = (
        explode_sensors(flatten_sites(sites))
        .select("sensor_id", "location_id")
        .distinct()
    )
    site_attributes = (
        flatten_sites(sites)
        .select("location_id", *_SITE_ATTRIBUTE_COLUMNS)
        .dropDuplicates(["location_id"])
    )
    pollutant_means = (
        F.avg(F.when(F.col("kind") == index, F.col("value"))).alias(name)
        for index, name in enumerate(pollutants, 1)
    )
    hourly_means = (
        _filter_pollutant_readings(hourly, pollutants)
        .join(broadcast_if_small(sensor_sites), "sensor_id")
        .groupBy(
            "location_id",
            time_bucket_start("datetime_from_utc", SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
        )
        .agg(
            F.struct(F.count("*").alias("n_readings"), *pollutant_means).alias(
                "figures"
            )
        )
    )
    enriched = hourly_means.join(
        broadcast_if_small(site_attributes, row_weight=4), "location_id"
    )
    return enriched.select(
        "location_id", "hour_start", *_SITE_ATTRIBUTE_COLUMNS, "figures.*"
    )


def find_unlisted_sensors(
    hourly: DataFrame, sites: DataFrame, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Return the sensors not listed by any site, with their count of valid readings for ``pollutants``."""
    listed_sensors = broadcast_if_small(
        explode_sensors(sites).select("sensor_id").distinct()
    )
    readings = _filter_pollutant_readings(
        hourly.join(listed_sensors, "sensor_id", "left_anti"), pollutants
    )
    return readings.groupBy("sensor_id").agg(F.count("*").alias("n_readings"))


def _filter_pollutant_readings(
    hourly: DataFrame, pollutants: Sequence[str]
) -> DataFrame:
    """Return valid readings for ``pollutants``, with the pollutant's 1-based index in that list as ``kind``."""
    return get_valid_readings(
        hourly, kind=F.array_position(F.lit(list(pollutants)), F.col("pollutant"))
    ).filter("kind > 0")
