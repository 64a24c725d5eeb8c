"""Site registry queries: regional coverage, active sensors and spatial relationships between sites."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airtally.config import INCREMENTAL_START, MAX_SITE_AGE, POLLUTANTS
from airtally.operators import neighbours, sites
from airtally.plans import reports
from airtally.queries import sql_parts as sql
from airtally.queries.sandbox import Sandbox
from airtally.sources.datasets import load


def count_locations_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites and PM2.5 sensors in each named bounding box.

    Returns one row per box, including empty boxes, so they can be compared before choosing one for an extract.
    """
    return sites.count_sites_per_box(
        load(spark, data_dir, "locations"), load(spark, data_dir, "region_boxes")
    )


COUNT_LOCATIONS_IN_BOX_SQL = f"""
WITH pm25 AS (SELECT * FROM {sql.SENSOR_LISTINGS} WHERE listed_as = 'pm25')
SELECT region_code,
    (SELECT count(*) FROM {sql.SITES} WHERE {sql.IN_NAMED_BOX}) AS n_locations,
    (SELECT count(*) FROM pm25 WHERE {sql.IN_NAMED_BOX}) AS n_pm25_listings,
    (SELECT count(DISTINCT sensor_id) FROM pm25 WHERE {sql.IN_NAMED_BOX}) AS n_pm25_sensors
FROM region_boxes"""


def region_sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sensor catalogue for all named regions and pollutants.

    One row per region, site, sensor and pollutant. Bounding boxes overlap, so a sensor may appear in several regions.
    """
    return sites.build_region_sensor_catalog(
        load(spark, data_dir, "locations"), load(spark, data_dir, "region_boxes")
    )


REGION_SENSOR_CATALOG_SQL = f"""
SELECT DISTINCT region_code, location_id, sensor_id, listed_as AS pollutant, location_name, country_code, lat, lon
FROM {sql.SENSOR_LISTINGS} JOIN region_boxes ON {sql.IN_NAMED_BOX} WHERE listed_as IS NOT NULL"""


def active_sensors(
    spark: SparkSession, data_dir: str, as_of: datetime = INCREMENTAL_START
) -> DataFrame:
    """Rank the region's PM2.5 sensors at sites that reported in the last week by recency and reading count.

    Fetching inactive sites wastes API quota, so these are the sensors worth keeping on the sensor list.
    """
    locations = load(spark, data_dir, "locations")
    hourly = load(spark, data_dir, "hourly")
    return sites.get_active_sensors(locations, hourly, as_of, MAX_SITE_AGE)


ACTIVE_SENSORS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY last_utc DESC, count_records DESC, sensor_id, location_id) AS position
FROM (
    SELECT DISTINCT location_id, sensor_id, {sql.parse_timestamp("l.last_utc")} AS last_utc,
        (SELECT count(*) FROM hourly h WHERE h.sensor_id = l.sensor_id) AS count_records
    FROM {sql.SENSOR_LISTINGS} l WHERE listed_as = 'pm25' AND {sql.IN_MAIN_BOX}
) WHERE last_utc >= '2025-07-25 00:00:00Z'"""


def catalog_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the site registry, the sensor list and the stored readings for each sensor.

    Identifies sensors that no site lists, sensors that are never fetched, and readings whose pollutant does not
    match the sensor's listings.
    """
    return sites.reconcile_catalog(
        *(
            load(spark, data_dir, table)
            for table in ("locations", "sensor_list", "hourly")
        )
    )


CATALOG_RECONCILIATION_SQL = f"""
WITH listed AS (
    SELECT sensor_id, count(DISTINCT location_id) AS n_sites, list(listed_as) FILTER (listed_as IS NOT NULL) AS names
    FROM {sql.SENSOR_LISTINGS} GROUP BY ALL
), known AS (
    SELECT sensor_id FROM listed UNION SELECT sensor_id FROM sensor_list UNION SELECT sensor_id FROM hourly
)
SELECT sensor_id, coalesce(max(n_sites), 0) AS n_sites, sensor_id IN (SELECT sensor_id FROM sensor_list) AS on_list,
    count(ingest_seq) AS n_rows, count(*) FILTER (NOT list_contains(names, pollutant)) AS n_mislabelled
FROM known LEFT JOIN listed USING (sensor_id) LEFT JOIN hourly USING (sensor_id)
WHERE sensor_id IS NOT NULL GROUP BY sensor_id"""


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each PM2.5 site's three nearest neighbours within five kilometres.

    These are the fallback candidates when the site is offline.
    """
    return neighbours.nearest_sites(load(spark, data_dir, "locations"))


NEAREST_SITES_SQL = f"""
WITH kept AS (SELECT DISTINCT location_id, lat, lon FROM {sql.SENSOR_LISTINGS} WHERE listed_as = 'pm25' AND {sql.HAS_VALID_COORDINATES})
SELECT location_id,
    (row_number() OVER (PARTITION BY location_id ORDER BY round(distance_km, 6), neighbour_id))::int AS position,
    neighbour_id, distance_km
FROM (
    SELECT a.location_id, b.location_id AS neighbour_id, {sql.DISTANCE_KM} AS distance_km
    FROM kept a JOIN kept b ON b.lat BETWEEN a.lat - 0.05 AND a.lat + 0.05 AND a.location_id <> b.location_id
) WHERE round(distance_km, 6) <= 5 QUALIFY position <= 3"""


def colocated_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites into connected components, linking any two that are at most 100 metres apart.

    One row per site. A physical location is often registered several times; use ``group_id`` to deduplicate it.
    """
    return neighbours.group_colocated_sites(load(spark, data_dir, "locations"))


COLOCATED_SITE_GROUPS_SQL = f"""
WITH RECURSIVE points AS (SELECT DISTINCT location_id, lat, lon FROM {sql.SITES} WHERE {sql.HAS_VALID_COORDINATES}),
links AS (
    SELECT a.location_id AS source, b.location_id AS target
    FROM points a JOIN points b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001 WHERE {sql.DISTANCE_KM} <= 0.1
), reached (location_id, other) AS (
    SELECT location_id, location_id FROM points
    UNION SELECT location_id, target FROM reached JOIN links ON source = other
)
SELECT location_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""


def neighbour_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement in daily PM2.5 between sites within ten kilometres of each other.

    One row per pair with at least five days in common. A site that disagrees with all its neighbours probably has
    sensor drift or incorrect coordinates in the registry.
    """
    return neighbours.compute_neighbour_agreement(
        load(spark, data_dir, "hourly"), load(spark, data_dir, "locations")
    )


NEIGHBOUR_AGREEMENT_SQL = f"""
WITH levels AS (
    SELECT location_id, lat, lon, datetime_from_utc::date AS utc_day, avg(value) AS level
    FROM {sql.PM25_READINGS}
    JOIN (SELECT DISTINCT location_id, lat, lon, sensor_id FROM {sql.SENSOR_LISTINGS} WHERE {sql.HAS_VALID_COORDINATES}) USING (sensor_id)
    GROUP BY ALL
)
SELECT a.location_id AS location_a, b.location_id AS location_b, count(*) AS n_days,
    avg(abs(a.level - b.level)) AS mean_abs_diff,
    CASE WHEN stddev_pop(a.level) > 1e-12 AND stddev_pop(b.level) > 1e-12 THEN corr(a.level, b.level) END
        AS correlation
FROM levels a JOIN levels b ON a.utc_day = b.utc_day AND a.location_id < b.location_id
WHERE {sql.DISTANCE_KM} <= 10 GROUP BY ALL HAVING count(*) >= 5"""


def fine_to_coarse_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PM2.5/PM10 ratio for sites that measure both in the same hours.

    A high ratio suggests smoke and a low ratio suggests dust; a ratio above 1 indicates a faulty sensor.
    """
    return neighbours.fine_to_coarse_ratio(
        load(spark, data_dir, "hourly"), load(spark, data_dir, "locations")
    )


FINE_TO_COARSE_RATIO_SQL = f"""
SELECT location_id, count(*) AS n_hours, avg(fine) AS mean_pm25, avg(coarse) AS mean_pm10,
    avg(fine) / nullif(avg(coarse), 0) AS ratio
FROM (
    SELECT location_id, datetime_from_utc, avg(value) FILTER (pollutant = 'pm25') AS fine,
        avg(value) FILTER (pollutant = 'pm10') AS coarse
    FROM {sql.READINGS} JOIN (SELECT DISTINCT location_id, sensor_id FROM {sql.SENSOR_LISTINGS}) USING (sensor_id)
    GROUP BY ALL
) WHERE fine IS NOT NULL AND coarse IS NOT NULL GROUP BY ALL"""


def build_site_hour_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the base table for exploratory analysis and modelling.

    It has one row per site and hour, with the site's location and PM2.5, PM10, ozone and NO2 pivoted into columns.
    """
    table_name = Sandbox(spark).table("site_hours")
    reports.build_site_hours(
        load(spark, data_dir, "hourly"), load(spark, data_dir, "locations"), table_name
    )
    return spark.table(table_name).drop("utc_month")


BUILD_SITE_HOUR_TABLE_SQL = f"""
SELECT location_id, date_trunc('hour', datetime_from_utc) AS hour_start, location_name, country_code, lat, lon,
    count(*) AS n_readings, {", ".join(f"avg(value) FILTER (pollutant = '{name}') AS {name}" for name in POLLUTANTS)}
FROM {sql.READINGS} JOIN (SELECT DISTINCT * EXCLUDE (listed_as) FROM {sql.SENSOR_LISTINGS}) USING (sensor_id)
WHERE pollutant IN {POLLUTANTS} GROUP BY ALL"""


def interpolate_daily_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily PM2.5 onto a 0.1-degree grid by inverse distance weighting of sites within 25 km.

    Intended for maps and for locations without a sensor. ``n_sites`` and ``nearest_km`` indicate reliability.
    """
    return neighbours.interpolate_daily_grid(
        load(spark, data_dir, "hourly"), load(spark, data_dir, "locations")
    )


INTERPOLATE_DAILY_SURFACE_SQL = f"""
WITH levels AS (
    SELECT location_id, lat, lon, datetime_from_utc::date AS utc_day, avg(value) AS level FROM {sql.PM25_READINGS}
    JOIN (SELECT DISTINCT sensor_id, location_id, lat, lon FROM {sql.SENSOR_LISTINGS} WHERE {sql.HAS_VALID_COORDINATES}) USING (sensor_id)
    GROUP BY ALL
), a AS (
    SELECT *, unnest(range(floor(lat * 10)::int - 3, floor(lat * 10)::int + 5))::int AS grid_y
    FROM (SELECT DISTINCT location_id, lat, lon FROM levels)
), b AS (
    SELECT grid_y, grid_x::int AS grid_x, grid_y / 10 AS lat, grid_x / 10 AS lon
    FROM (SELECT grid_y, unnest(range(-1800, 1800)) AS grid_x FROM (SELECT DISTINCT grid_y FROM a))
    WHERE abs(grid_y) <= 900
), near AS (SELECT location_id, grid_y, grid_x, {sql.DISTANCE_KM} AS km FROM a JOIN b USING (grid_y) WHERE km <= 25)
SELECT grid_y, grid_x, utc_day, count(*) AS n_sites, min(km) AS nearest_km,
    sum(level / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS estimate
FROM levels JOIN near USING (location_id) GROUP BY ALL"""
