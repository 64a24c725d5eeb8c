"""Site metadata operators: filter monitoring sites and build sensor catalogs."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.config import PM25, Selection
from airtally.functions.geo import GLOBAL_BOUNDS, in_bounding_box, has_coordinates
from airtally.functions.numbers import array_size_or_zero, total
from airtally.functions.times import parse_instant
from airtally.operators.arrivals import union_by_name
from airtally.operators.counts import count_records
from airtally.operators.ranking import top, with_global_row_number
from airtally.operators.spatial import join_boxes


def flatten_sites(sites: DataFrame) -> DataFrame:
    """Add the nested site fields as top-level columns."""
    return sites.withColumns(
        {
            "location_id": F.col("id"),
            "location_name": F.col("name"),
            "country_code": F.col("country.code"),
            "lat": F.col("coordinates.latitude"),
            "lon": F.col("coordinates.longitude"),
            "last_utc": F.col("datetime_last.utc"),
            "last_local": F.col("datetime_last.local"),
            "n_sensors": array_size_or_zero("sensors"),
        }
    )


def filter_sites_with_coordinates(sites: DataFrame) -> DataFrame:
    """Return the flattened sites that have coordinates."""
    return flatten_sites(sites).filter(has_coordinates(F.col("lat"), F.col("lon")))


def filter_sites_with_valid_coordinates(sites: DataFrame) -> DataFrame:
    """Return the flattened sites that have coordinates within the valid latitude and longitude ranges."""
    return filter_sites_with_coordinates(sites).filter(
        in_bounding_box(F.col("lat"), F.col("lon"), GLOBAL_BOUNDS)
    )


def select_sites(sites: DataFrame, selection: Selection) -> DataFrame:
    """Return the flattened sites that match the selection. Sites with a null country pass the country filter."""
    flattened = (
        filter_sites_with_coordinates(sites)
        if selection.drop_zero
        else flatten_sites(sites)
    )
    if selection.country:
        flattened = flattened.filter(
            F.col("country_code").isNull()
            | (F.col("country_code") == selection.country)
        )
    if selection.active_since:
        flattened = flattened.filter(
            parse_instant(F.col("last_utc")) >= F.lit(selection.active_since)
        )
    return flattened.filter(in_bounding_box(F.col("lat"), F.col("lon"), selection.box))


def explode_sensors(sites: DataFrame) -> DataFrame:
    """Return one row per sensor with a non-null ID, adding ``sensor_id``, ``pollutant`` and ``sensor_index``."""
    return (
        sites.select("*", F.posexplode("sensors").alias("sensor_index", "sensor"))
        .withColumns(
            {
                "sensor_id": F.col("sensor.id"),
                "pollutant": F.col("sensor.parameter.name"),
            }
        )
        .filter(F.col("sensor_id").isNotNull())
        .drop("sensor", "sensors")
    )


def sensor_ids_for_pollutant(pollutant: str) -> Column:
    """Return an array of a site's non-null sensor IDs for the given pollutant."""
    return F.array_compact(
        F.filter("sensors", lambda sensor: sensor["parameter"]["name"] == pollutant)[
            "id"
        ]
    )


def concat_pollutant_names() -> Column:
    """Return a site's distinct pollutant names as a sorted, comma-separated string."""
    names = F.array_sort(F.array_distinct("sensors.parameter.name"))
    return F.concat_ws(",", names)


def select_sensors(sites: DataFrame, selection: Selection) -> DataFrame:
    """Return the sensors for the selected pollutant at the selected sites, including duplicates."""
    return explode_sensors(select_sites(sites, selection)).filter(
        F.col("pollutant") == selection.pollutant
    )


def select_sensor_ids(
    sites: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Return the distinct ``sensor_id`` values of the selected sensors."""
    return select_sensors(sites, selection).select("sensor_id").distinct()


def build_sensor_catalog(
    sites: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Build the catalog that drives an extract: the selected sensors with their site metadata."""
    columns = [
        "sensor_id",
        "location_id",
        "location_name",
        "lat",
        "lon",
        "last_utc",
        "last_local",
    ]
    return select_sensors(sites, selection).select(*columns)


def get_first_sensors(
    listed_sites: DataFrame, selection: Selection, n: int = 5
) -> DataFrame:
    """Return the first ``n`` selected sensors in API response order."""
    sensors = select_sensors(listed_sites, selection).withColumnRenamed(
        "position", "site_index"
    )
    first_sensors = top(sensors, ["response_id", "site_index", "sensor_index"], n)
    return first_sensors.select("position", "sensor_id", "location_id")


def get_active_sensors(
    sites: DataFrame,
    hourly: DataFrame,
    as_of: datetime,
    max_age: timedelta,
    selection: Selection = Selection(),
) -> DataFrame:
    """Return the selected sensors at sites that reported within ``max_age``, ranked by recency, then record count."""
    active = (
        select_sensors(sites, replace(selection, active_since=as_of - max_age))
        .select(
            "location_id",
            "sensor_id",
            parse_instant(F.col("last_utc")).alias("last_utc"),
        )
        .distinct()
    )
    with_counts = active.join(count_records(hourly), "sensor_id", "left").fillna(
        {"count_records": 0}
    )
    return with_global_row_number(
        with_counts.select("location_id", "sensor_id", "last_utc", "count_records"),
        [F.desc("last_utc"), F.desc("count_records"), "sensor_id", "location_id"],
    )


def count_sites_per_box(
    sites: DataFrame, boxes: DataFrame, pollutant: str = PM25
) -> DataFrame:
    """Count the sites in each bounding box, along with their sensor listings and distinct sensors for a pollutant."""
    points = filter_sites_with_coordinates(sites).select(
        "lat", "lon", sensor_ids_for_pollutant(pollutant).alias("ids")
    )
    listings = join_boxes(points, boxes).select(
        "region_code", F.posexplode_outer("ids").alias("index", "id")
    )
    counts = listings.groupBy("region_code").agg(
        F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("n_locations"),
        F.count("id").alias(f"n_{pollutant}_listings"),
        F.count_distinct("id").alias(f"n_{pollutant}_sensors"),
    )
    return boxes.select("region_code").join(counts, "region_code", "left").fillna(0)


def build_region_sensor_catalog(sites: DataFrame, boxes: DataFrame) -> DataFrame:
    """Build a single sensor catalog covering all bounding boxes and pollutants."""
    columns = [
        "location_id",
        "sensor_id",
        "pollutant",
        "location_name",
        "country_code",
        "lat",
        "lon",
    ]
    sensors = explode_sensors(filter_sites_with_coordinates(sites)).filter(
        F.col("pollutant").isNotNull()
    )
    return join_boxes(sensors.select(*columns), boxes).distinct()


def map_regions_to_sensors(sites: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the distinct (``region_code``, ``sensor_id``) pairs for the sites in each region's bounding box."""
    sensors = explode_sensors(filter_sites_with_coordinates(sites)).select(
        "sensor_id", "lat", "lon"
    )
    return join_boxes(sensors, boxes).select("region_code", "sensor_id").distinct()


def reconcile_catalog(
    sites: DataFrame, sensor_list: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Return the site count, ``sensor_list`` membership and total and mislabelled row counts per sensor in any input."""
    listings = explode_sensors(sites)
    has_pollutant = F.col("pollutant").isNotNull()
    by_pollutant = (
        union_by_name(
            listings.select("sensor_id", "pollutant", has_pollutant.alias("listed")),
            hourly.filter(F.col("sensor_id").isNotNull()).select(
                "sensor_id", "pollutant", F.lit(1).alias("n_rows")
            ),
        )
        .groupBy("sensor_id", "pollutant")
        .agg(
            (F.count_if("listed") > 0).alias("listed"), F.sum("n_rows").alias("n_rows")
        )
    )
    combined = union_by_name(
        by_pollutant,
        listings.select("sensor_id", F.col("id").alias("site")).distinct(),
        sensor_list.select("sensor_id", F.lit(True).alias("on_list")),
    )
    unlisted_row_count = total(
        F.when(has_pollutant & ~F.col("listed"), F.col("n_rows"))
    )
    return combined.groupBy("sensor_id").agg(
        F.count("site").alias("n_sites"),
        (F.count("on_list") > 0).alias("on_list"),
        total("n_rows").alias("n_rows"),
        F.when(F.bool_or("listed"), unlisted_row_count)
        .otherwise(0)
        .alias("n_mislabelled"),
    )
