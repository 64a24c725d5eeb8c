"""Queries that parse landed API responses and audit fetch outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.config import DRAFT_BOX, Selection
from airtally.functions.times import parse_instant, seconds_between
from airtally.operators import paging, sites
from airtally.operators.arrivals import last_per_key
from airtally.plans import land
from airtally.queries import sql_parts as sql
from airtally.queries.sandbox import Sandbox
from airtally.schemas import READING_COLUMNS
from airtally.sources import responses
from airtally.sources.datasets import load, load_responses


def scan_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every country in the valid catalogue responses, with its response ID and position.

    Countries are not deduplicated, so changes between listings stay visible.
    """
    country_responses = responses.filter_by_endpoint(
        load(spark, data_dir, "catalog_pages"), responses.COUNTRIES
    )
    responses.report_unusable(country_responses)
    return responses.read_countries(country_responses)


SCAN_COUNTRIES_SQL = f"""
SELECT response_id, position, (e ->> '$.id')::bigint AS id, e ->> '$.code' AS code, e ->> '$.name' AS name
FROM {sql.elements(sql.filter_valid_responses("countries", "catalog_pages"))}"""


def parameter_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest catalogue record for each measurement parameter.

    One row per ID. Use it to look up the pollutant name for a ``Selection``.
    """
    parameter_responses = responses.filter_by_endpoint(
        load(spark, data_dir, "catalog_pages"), responses.PARAMETERS
    )
    responses.report_unusable(parameter_responses)
    parameters = responses.read_parameters(parameter_responses).filter(
        F.col("id").isNotNull()
    )
    latest = last_per_key(parameters, ["id"], ["response_id", "position"])
    return latest.select("id", "name", "display_name", "units", "description")


PARAMETER_CATALOG_SQL = f"""
SELECT (e ->> '$.id')::bigint AS id, e ->> '$.name' AS name, e ->> '$.displayName' AS display_name,
    e ->> '$.units' AS units, e ->> '$.description' AS description
FROM {sql.elements(sql.filter_valid_responses("parameters", "catalog_pages"))}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC, position DESC) = 1"""


def scan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every site listing to a nested table and return one flattened row per listing.

    Listings are not filtered or deduplicated, so the result shows exactly what the API returned in each response.
    """
    listings = land.store_site_listings(
        load(spark, data_dir, "api_pages"), Sandbox(spark).table("site_listings")
    )
    return sites.flatten_sites(listings).select(
        *("response_id", "position", "id", "name", "country_code", "lat", "lon"),
        parse_instant(F.col("last_utc")).alias("last_utc"),
        "n_sensors",
        sites.concat_pollutant_names().alias("pollutants"),
    )


SCAN_LOCATIONS_SQL = f"""
SELECT response_id, position, id, name, country_code, lat, lon, {sql.parse_timestamp("last_utc")} AS last_utc,
    len(sensors)::int AS n_sensors,
    coalesce(array_to_string(list_sort(list_distinct([s ->> '$.parameter.name' FOR s IN sensors])), ','), '')
        AS pollutants
FROM {sql.RAW_SITES}"""


def discover_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region's PM2.5 sensors from the landed site listings, including duplicates.

    One row per listing, with the site's name, coordinates and last report time. An extract fetches these sensors.
    """
    return land.discover_sensors(load(spark, data_dir, "api_pages"))


_RAW_PM25_SENSORS = f"""(
SELECT *, (s ->> '$.id')::bigint AS sensor_id
FROM (SELECT *, unnest(sensors) AS s, generate_subscripts(sensors, 1) AS place FROM {sql.RAW_SITES})
WHERE sensor_id IS NOT NULL AND (s ->> '$.parameter.name') = 'pm25')"""

DISCOVER_SENSORS_SQL = f"""
SELECT sensor_id, id AS location_id, name AS location_name, lat, lon, last_utc, last_local
FROM {_RAW_PM25_SENSORS} WHERE {sql.IN_MAIN_BOX}"""


def first_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five PM2.5 sensors in the draft bounding box, in response order, for a trial extract.

    A small sample is enough to test a change without exhausting the API quota.
    """
    return sites.get_first_sensors(
        responses.read_sites(load(spark, data_dir, "api_pages")),
        Selection(box=DRAFT_BOX),
    )


FIRST_SENSORS_SQL = f"""
SELECT (row_number() OVER (ORDER BY response_id, s.position, place))::int AS position, sensor_id, id AS location_id
FROM (SELECT * EXCLUDE (s) FROM {_RAW_PM25_SENSORS}) s
WHERE coalesce(country_code, 'US') = 'US' AND lat BETWEEN 32.53 AND 42.01 AND lon BETWEEN -124.48 AND -114.13
ORDER BY 1 LIMIT 5"""


def scan_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sub-hourly measurements from the landed responses, with the duration of each period.

    Values are not cleaned, so the result can include negative values and zero-length periods.
    """
    measurements = responses.read_readings(
        load(spark, data_dir, "api_pages"), responses.MEASUREMENTS
    )
    return measurements.select(
        *(
            "response_id",
            "position",
            "sensor_id",
            "value",
            "units",
            "pollutant",
            "datetime_from_utc",
        ),
        seconds_between("datetime_from_utc", "datetime_to_utc")
        .cast("bigint")
        .alias("period_seconds"),
    )


SCAN_MEASUREMENTS_SQL = f"""
SELECT response_id, position, sensor_id, value, units, pollutant, datetime_from_utc,
    (epoch_us(datetime_to_utc) - epoch_us(datetime_from_utc)) // 1000000 AS period_seconds
FROM {sql.flatten_readings(sql.filter_valid_responses("measurements"))}"""


def flatten_hour_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid hourly responses into readings, each with its response ID and position.

    Retried pages are not deduplicated, so any stored reading can be traced back to its source response. Failed and
    malformed responses are written to a rejects table.
    """
    readings = land.flatten_hourly_responses(
        load_responses(spark, data_dir), Sandbox(spark).table("rejected_responses")
    )
    return readings.select("response_id", "position", *READING_COLUMNS)


FLATTEN_HOUR_PAGES_SQL = f"""
SELECT response_id, position, {sql.READING_SELECT_LIST} FROM {sql.flatten_readings(sql.filter_valid_responses("hours"))}"""


def fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise requests, failures, records fetched and remaining quota per extract, endpoint and sensor.

    Start here when debugging a slow or incomplete extract.
    """
    return paging.audit_fetches(load_responses(spark, data_dir))


FETCH_AUDIT_SQL = f"""
SELECT extract_id, endpoint, sensor_id, count(*) AS n_responses, count(*) FILTER (NOT sound) AS n_failed,
    sum(CASE WHEN sound THEN len(json_extract(body, '$.results[*]')) ELSE 0 END)::bigint AS n_records,
    min(rate_remaining) AS min_remaining, last(status ORDER BY response_id) AS last_status,
    last(coalesce(rate_remaining::text, 'N/A') || '/' || coalesce(rate_limit::text, 'N/A') ORDER BY response_id)
        AS last_quota
FROM (SELECT *, {sql.IS_VALID_RESPONSE} AS sound FROM api_pages) GROUP BY ALL"""


def fetch_stop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop reason for each fetch, and the page to resume from if it is incomplete.

    Once readings are flattened, a failed page looks the same as the end of the data; this query distinguishes them.
    """
    return paging.get_stop_reasons(
        paging.get_page_status(load_responses(spark, data_dir))
    )


FETCH_STOP_REASONS_SQL = f"""
WITH landed AS (
    SELECT DISTINCT extract_id, sensor_id, page FROM api_pages WHERE endpoint = 'hours' AND sensor_id IS NOT NULL
), fetches AS (
    SELECT extract_id, sensor_id, count(n_entries)::int AS pages_read, coalesce(sum(n_entries), 0)::bigint AS rows_read
    FROM landed LEFT JOIN {sql.CONSUMED_PAGES} USING (extract_id, sensor_id, page) GROUP BY ALL
), stopped AS (
    SELECT *, CASE
        WHEN pages_read = 100 THEN 'page_cap'
        WHEN (extract_id, sensor_id, pages_read + 1) IN (SELECT (extract_id, sensor_id, page) FROM {sql.DEDUPLICATED_PAGES})
            THEN 'complete'
        WHEN (extract_id, sensor_id, pages_read + 1) IN (SELECT (extract_id, sensor_id, page) FROM landed)
            THEN 'failed'
        ELSE 'missing' END AS stop_reason
    FROM fetches
)
SELECT *, CASE WHEN stop_reason IN ('failed', 'missing') THEN pages_read + 1 END AS resume_page FROM stopped"""


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how often failed requests succeed on retry, and the mean time to recovery.

    Returns one row per endpoint and initial failure type, to help tune the retry limit.
    """
    return paging.summarise_retries(load_responses(spark, data_dir))


RETRY_OUTCOMES_SQL = f"""
WITH pages AS (
    SELECT endpoint, count(*) AS n_attempts, first(sound ORDER BY response_id) AS first_sound,
        first(status ORDER BY response_id) AS first_status,
        epoch(first(fetched_at ORDER BY response_id) FILTER (sound) - first(fetched_at ORDER BY response_id)) AS wait
    FROM (SELECT *, {sql.IS_VALID_RESPONSE} AS sound FROM api_pages) GROUP BY endpoint, extract_id, sensor_id, page
)
SELECT endpoint, coalesce(if(first_status = 200, 'malformed', 'http_' || first_status), 'no_answer') AS first_failure,
    count(*) AS n_pages, count(*) FILTER (n_attempts > 1) AS n_retried, count(wait) AS n_recovered,
    avg(wait) AS mean_seconds_to_recover
FROM pages WHERE NOT first_sound GROUP BY ALL"""


def quota_usage_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the overall request rate per minute with the shared API quota.

    Peak load uses a sliding 60-second window, since a burst can cross a minute boundary.
    """
    return paging.compute_quota_usage(load(spark, data_dir, "api_pages"))


QUOTA_USAGE_BY_MINUTE_SQL = """
SELECT date_trunc('minute', fetched_at) AS minute_start, count(*) AS n_requests,
    count(*) FILTER (status = 429) AS n_throttled, min(rate_remaining) AS min_remaining,
    max(recent) AS peak_load, max(recent) > 60 AS over_quota
FROM (
    SELECT *, count(*) OVER (ORDER BY epoch_us(fetched_at) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS recent
    FROM api_pages
) GROUP BY ALL"""
