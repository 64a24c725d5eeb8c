"""Queries for pollution levels by time and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import air_quality_index, estimates, regions, summaries
from airtally.plans import reports
from airtally.plans.load import replace_readings
from airtally.plans.push import push_staged
from airtally.queries import sql_parts as sql
from airtally.queries.sandbox import Sandbox
from airtally.sources.datasets import load, get_table_path

_REGION_TABLES = ("hourly", "locations", "region_boxes")
_DAILY_SUMMARY_COLUMNS = """sensor_id, datetime_from_utc::date AS utc_day, count(*) AS n_readings, avg(value) AS mean_value,
    min(value) AS min_value, max(value) AS max_value"""


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by sensor and UTC day.

    Readings are deduplicated by sensor-hour and invalid values are excluded. Most other reports build on these rows.
    """
    return summaries.daily_summary(load(spark, data_dir, "hourly"))


DAILY_SUMMARY_SQL = f"SELECT {_DAILY_SUMMARY_COLUMNS} FROM {sql.READINGS} GROUP BY ALL"


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily summary, push the staged readings to a copy of the stored ones, and refresh their days.

    The figures equal those of a full rebuild. ``refreshed`` marks the days that gained a reading.
    """
    sandbox = Sandbox(spark)
    hourly = load(spark, data_dir, "hourly")
    readings_table = replace_readings(hourly, sandbox.table("readings")).name
    summary_table = sandbox.table("daily_summary")
    reports.build_daily_summary(hourly, summary_table)
    push_staged(
        spark,
        get_table_path(spark, data_dir, "staged_hourly"),
        readings_table,
        sandbox.table("job_ledger"),
    )
    refreshed = reports.refresh_daily_summary(
        readings_table, load(spark, data_dir, "staged_hourly"), summary_table
    )
    return refreshed.drop("utc_month", "bucket")


REFRESH_DAILY_SUMMARY_SQL = f"""
SELECT {_DAILY_SUMMARY_COLUMNS}, bool_or(is_new) AS refreshed
FROM (
    SELECT *, false AS is_new FROM {sql.deduplicate_readings("hourly")} UNION ALL SELECT *, true FROM ({sql.NEW_STAGED_ROWS})
) WHERE {sql.IS_USABLE_VALUE} GROUP BY ALL"""


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean PM2.5 by local hour, separately for weekdays and weekends.

    Local timestamps are used without time zone conversion because traffic and heating follow wall-clock time.
    """
    return summaries.compute_diurnal_profile(load(spark, data_dir, "hourly"))


DIURNAL_PROFILE_SQL = f"""
SELECT sensor_id, isodow(wall) > 5 AS weekend, hour(wall)::int AS local_hour, count(*) AS n_readings,
    avg(value) AS mean_value
FROM (SELECT *, try_strptime(left(datetime_from_local, 19), '%Y-%m-%dT%H:%M:%S') AS wall FROM {sql.PM25_READINGS})
WHERE wall IS NOT NULL GROUP BY ALL"""


def rolling_24h_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour mean of PM2.5 for each reading.

    The window frame is range-based rather than row-based. The mean is null if it contains fewer than 18 readings.
    """
    return summaries.compute_rolling_24h_mean(load(spark, data_dir, "hourly"))


ROLLING_24H_MEAN_SQL = f"""
SELECT {sql.KEY_COLUMNS}, value, count(*) OVER w AS n_readings,
    CASE WHEN n_readings >= 18 THEN avg(value) OVER w END AS mean_24h
FROM {sql.PM25_READINGS}
WINDOW w AS (
    PARTITION BY sensor_id ORDER BY epoch_us(datetime_from_utc) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)"""


def annual_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's annual PM2.5 mean, 98th percentile and number of exceedance days.

    Air quality standards are defined in terms of these metrics. Only days with at least 18 readings are included.
    """
    return summaries.summarise_years(load(spark, data_dir, "hourly"))


ANNUAL_SENSOR_SUMMARY_SQL = f"""
SELECT sensor_id, year(utc_day)::int AS utc_year, count(*) AS n_days, avg(mean) AS annual_mean,
    list(mean ORDER BY mean)[(98 * count(*) + 99) // 100] AS p98, count(*) FILTER (round(mean, 6) > 35) AS n_days_over
FROM {sql.PM25_DAYS} WHERE n >= 18 GROUP BY ALL"""


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of consecutive high-PM2.5 days for each sensor.

    Returns one row per episode. A day with too few readings ends an episode; a month boundary does not.
    """
    return summaries.find_pollution_episodes(load(spark, data_dir, "hourly"))


POLLUTION_EPISODES_SQL = f"""
SELECT sensor_id, min(utc_day) AS first_day, max(utc_day) AS last_day, count(*) AS n_days, max(mean) AS peak_mean
FROM (
    SELECT *, utc_day - (row_number() OVER (PARTITION BY sensor_id ORDER BY utc_day))::int AS episode
    FROM {sql.PM25_DAYS} WHERE n >= 18 AND round(mean, 6) > 35
) GROUP BY sensor_id, episode"""


def daily_air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Air Quality Index (AQI) and health category for each valid sensor-day.

    The AQI is the public reporting scale, ranging from 0 (clean) to over 300 (hazardous).
    """
    return air_quality_index.compute_daily_aqi(load(spark, data_dir, "hourly"))


def _build_aqi_sql(subquery: str, concentration_col: str) -> str:
    return f"""
SELECT levels.* EXCLUDE (tenths), round(bottom + (top - bottom) * (tenths - low) / (high - low))::int AS aqi, category
FROM (SELECT *, floor(round({concentration_col} * 10, 6)) AS tenths FROM {subquery}) levels ASOF JOIN (VALUES
    ('good', 0, 90, 0, 50), ('moderate', 91, 354, 51, 100), ('unhealthy_for_sensitive_groups', 355, 554, 101, 150),
    ('unhealthy', 555, 1254, 151, 200), ('very_unhealthy', 1255, 2254, 201, 300), ('hazardous', 2255, 3254, 301, 500)
) bands (category, low, high, bottom, top) ON tenths >= low"""


DAILY_AIR_QUALITY_INDEX_SQL = _build_aqi_sql(
    f"(SELECT sensor_id, utc_day, mean AS mean_value FROM {sql.PM25_DAYS} WHERE n >= 18)",
    "mean_value",
)


def hourly_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's hourly NowCast AQI from the trailing twelve hours.

    The daily mean is not available until the next day, so the NowCast serves as a real-time estimate.
    """
    return air_quality_index.nowcast(load(spark, data_dir, "hourly"))


_NOWCASTS = f"""(
WITH hours AS (
    SELECT sensor_id, date_trunc('hour', datetime_from_utc) AS measured, avg(value) AS value
    FROM {sql.PM25_READINGS} GROUP BY ALL
), recent AS (
    SELECT *, greatest(min(value) OVER w / nullif(max(value) OVER w, 0), 0.5) AS factor
    FROM (SELECT *, measured + to_hours(age) AS hour_start FROM (SELECT *, unnest(range(12)) AS age FROM hours))
    WINDOW w AS (PARTITION BY sensor_id, hour_start)
)
SELECT sensor_id, hour_start, sum(pow(factor, age) * value) / sum(pow(factor, age)) AS nowcast
FROM recent GROUP BY ALL HAVING min(age) = 0 AND count(*) FILTER (age <= 2) >= 2)"""

HOURLY_NOWCAST_SQL = _build_aqi_sql(_NOWCASTS, "nowcast")


def region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report table of monthly, yearly and overall PM2.5 aggregates per region.

    ``period`` has the form ``2025-07``, ``2025`` or ``all``. Means are computed from readings, not from monthly means.
    """
    inputs = (load(spark, data_dir, name) for name in _REGION_TABLES)
    return reports.build_region_report(*inputs, Sandbox(spark).table("region_report"))


REGION_REPORT_SQL = f"""
SELECT region_code, period, count(DISTINCT sensor_id) AS n_sensors, count(*) AS n_readings,
    avg(value) AS mean_value, max(value) AS max_value
FROM (
    SELECT *, unnest([strftime(datetime_from_utc, '%Y-%m'), strftime(datetime_from_utc, '%Y'), 'all']) AS period
    FROM {sql.PM25_READINGS}
) JOIN {sql.REGION_MEMBERS} USING (sensor_id) GROUP BY ALL"""


def worst_days_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten days with the highest mean PM2.5 per region and year.

    Sensors are weighted equally in the daily mean, regardless of how many hours they reported.
    """
    return regions.find_most_polluted_days(
        *(load(spark, data_dir, name) for name in _REGION_TABLES)
    )


WORST_DAYS_BY_REGION_SQL = f"""
SELECT region_code, year(utc_day)::int AS utc_year,
    (row_number() OVER (PARTITION BY region_code, year(utc_day) ORDER BY round(avg(mean), 6) DESC, utc_day))::int
        AS position,
    utc_day, count(*) AS n_sensors, avg(mean) AS region_mean
FROM {sql.PM25_DAYS} JOIN {sql.REGION_MEMBERS} USING (sensor_id)
GROUP BY region_code, utc_day QUALIFY position <= 10"""


def grid_monthly_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate PM2.5 by month on a half-degree grid for map visualisations.

    Cells are identified by their south-west corner. A sensor is counted once in each cell where it is listed.
    """
    return regions.compute_monthly_grid(
        load(spark, data_dir, "hourly"), load(spark, data_dir, "locations")
    )


GRID_MONTHLY_MAP_SQL = f"""
SELECT cell_lat, cell_lon, date_trunc('month', datetime_from_utc)::date AS month_start,
    count(DISTINCT sensor_id) AS n_sensors, count(*) AS n_readings, avg(value) AS mean_value
FROM {sql.PM25_READINGS} JOIN (
    SELECT DISTINCT sensor_id, floor(lat * 2) / 2 AS cell_lat, floor(lon * 2) / 2 AS cell_lon
    FROM {sql.SENSOR_LISTINGS} WHERE {sql.HAS_VALID_COORDINATES}
) USING (sensor_id) GROUP BY ALL"""


def pollution_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group polluted cell-days that are adjacent in space and time into events (connected components).

    Returns one row per event, so a smoke plume that drifts across the grid for a week is counted once.
    """
    return regions.detect_pollution_events(
        load(spark, data_dir, "hourly"), load(spark, data_dir, "locations")
    )


POLLUTION_EVENTS_SQL = f"""
WITH RECURSIVE polluted AS (
    SELECT *, row_number() OVER (ORDER BY utc_day, cell_y, cell_x) AS node FROM (
        SELECT datetime_from_utc::date AS utc_day, cell_y, cell_x, avg(value) AS mean
        FROM {sql.PM25_READINGS} JOIN (
            SELECT DISTINCT sensor_id, floor(lat * 8)::int AS cell_y, floor(lon * 8)::int AS cell_x
            FROM {sql.SENSOR_LISTINGS} WHERE {sql.HAS_VALID_COORDINATES}
        ) USING (sensor_id) GROUP BY ALL HAVING round(mean, 6) > 35
    )
), touches AS (
    SELECT a.node AS source, b.node AS target FROM polluted a JOIN polluted b
    ON b.utc_day BETWEEN a.utc_day - 1 AND a.utc_day + 1
    WHERE abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
), reached (node, other) AS (
    SELECT node, node FROM polluted UNION SELECT node, target FROM reached JOIN touches ON source = other
)
SELECT min(utc_day) AS first_day, arg_min(cell_y, node) AS cell_y, arg_min(cell_x, node) AS cell_x,
    max(utc_day) AS last_day, count(*) AS n_cell_days, max(mean) AS peak_mean
FROM polluted JOIN (SELECT node, min(other) AS event FROM reached GROUP BY ALL) USING (node) GROUP BY event"""


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the stored values per pollutant and year.

    The median, 90th and 98th percentiles come from a single-pass sketch. Duplicates are included.
    """
    return estimates.estimate_value_quantiles(load(spark, data_dir, "hourly"))


def sample_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 100 readings per sensor for plotting and exploration.

    The sample is stratified by sensor so that sensors with long histories do not dominate it.
    """
    return estimates.sample_per_sensor(load(spark, data_dir, "hourly"))
