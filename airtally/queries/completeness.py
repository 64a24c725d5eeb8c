"""Queries for row counts, data completeness and gaps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import counts, coverage, estimates, extracts
from airtally.plans.load import get_top_sensors
from airtally.plans.reports import build_daily_sketches
from airtally.queries import sql_parts as sql
from airtally.queries.sandbox import Sandbox
from airtally.schemas import READING_COLUMNS
from airtally.sources.datasets import load, load_responses

_DISTINCT_SENSOR_HOURS = f"""(SELECT DISTINCT sensor_id, date_trunc('hour', datetime_from_utc) AS hour_start
    FROM hourly WHERE {sql.KEY_NOT_NULL})"""


def _build_coverage_sql(from_clause: str) -> str:
    return f"""
SELECT sensor_id, count(datetime_from_local) AS observations, 83999::bigint AS max_expected,
    observations / 83999 * 100 AS presence_pct, row_number() OVER (ORDER BY observations DESC, sensor_id) AS position
FROM {from_clause} GROUP BY sensor_id"""


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors by their coverage of the backfill range, highest first.

    Every row with a local start time is counted, so duplicates can push coverage above 100 percent.
    """
    return coverage.sensor_coverage(load(spark, data_dir, "hourly"))


SENSOR_COVERAGE_SQL = _build_coverage_sql("hourly WHERE sensor_id IS NOT NULL")


def regional_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage for each PM2.5 sensor in the region from sites and raw responses.

    No readings table is required, so this can be used to decide whether an extract is worth loading.
    """
    return coverage.regional_coverage(
        load(spark, data_dir, "locations"), load_responses(spark, data_dir)
    )


REGIONAL_COVERAGE_REPORT_SQL = _build_coverage_sql(
    f"{sql.EXTRACTED_READINGS} WHERE sensor_id IN {sql.SELECTED_SENSORS}"
)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the readings table: row and column counts, plus missing and distinct counts per reading column.

    Returns one row per column. NaN counts as missing; empty strings do not.
    """
    return counts.profile_table(load(spark, data_dir, "hourly"), READING_COLUMNS)


_NAN_TO_NULL_COLUMNS = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in ("value", "coverage_pct")
)

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(*) AS n_rows, 10 AS n_columns, count(*) - count({name}) AS n_missing,
    count(DISTINCT {name}) AS n_distinct
FROM (SELECT * REPLACE ({_NAN_TO_NULL_COLUMNS}) FROM hourly)"""
    for name in READING_COLUMNS
)


def records_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per sensor, in sensor ID order, for the records chart.

    ``label`` is the ID as a string for the chart axis; ``position`` preserves the numeric order.
    """
    return counts.count_records_per_sensor(load(spark, data_dir, "hourly"))


RECORDS_PER_SENSOR_SQL = """
SELECT sensor_id, sensor_id::text AS label, count(*) AS count_records,
    row_number() OVER (ORDER BY sensor_id) AS position
FROM hourly WHERE sensor_id IS NOT NULL GROUP BY sensor_id"""


def top_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sensors with the most rows, querying the readings table by name.

    This is a post-load sanity check. Rows with a null sensor ID are ranked as one group so that they stand out.
    """
    view_name = f"hourly_{uuid.uuid4().hex}"
    load(spark, data_dir, "hourly").createTempView(view_name)
    return get_top_sensors(spark, view_name)


TOP_SENSORS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, sensor_id))::int AS position, sensor_id, count(*) AS count_records
FROM hourly GROUP BY sensor_id ORDER BY 1 LIMIT 10"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first ten stored rows.

    Rows are sorted by ingestion order because file read order is not guaranteed.
    """
    return counts.preview(load(spark, data_dir, "hourly"))


PREVIEW_ROWS_SQL = "SELECT * FROM hourly ORDER BY ingest_seq LIMIT 10"


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly completeness per sensor from distinct hours, including months with no data.

    Unlike the coverage report, this never exceeds 100 percent and shows which months are sparse.
    """
    return coverage.compute_monthly_completeness(load(spark, data_dir, "hourly"))


MONTHLY_COMPLETENESS_SQL = """
WITH present AS (
    SELECT sensor_id, date_trunc('month', datetime_from_utc)::date AS month_start,
        count(DISTINCT date_trunc('hour', datetime_from_utc)) AS n
    FROM hourly
    WHERE sensor_id IS NOT NULL AND isfinite(value) AND datetime_from_utc::date BETWEEN '2016-01-01' AND '2025-07-31'
    GROUP BY ALL
), calendar AS (
    SELECT sensor_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::date AS month_start
    FROM present GROUP BY sensor_id
)
SELECT sensor_id, month_start, coalesce(n, 0) AS hours_present, 24 * day(last_day(month_start)) AS hours_expected,
    hours_present / hours_expected * 100 AS completeness_pct
FROM calendar LEFT JOIN present USING (sensor_id, month_start)"""


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each sensor's hourly time series as ranges to refetch.

    ``gap_start`` is the first missing hour and ``gap_end`` is the next hour with a reading.
    """
    return coverage.find_gaps(load(spark, data_dir, "hourly"))


GAP_REPORT_SQL = f"""
SELECT *, date_diff('hour', gap_start, gap_end) AS missing_hours
FROM (
    SELECT sensor_id, lag(hour_start) OVER (PARTITION BY sensor_id ORDER BY hour_start) + INTERVAL 1 HOUR AS gap_start,
        hour_start AS gap_end
    FROM {_DISTINCT_SENSOR_HOURS}
) WHERE gap_start < gap_end"""


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a small set of requests that covers every gap, with the page count for each.

    The API quota counts requests rather than rows, so gaps up to one page of hours apart are merged into one
    range. The page count includes the empty page that ends pagination.
    """
    return extracts.plan_gap_refetches(load(spark, data_dir, "hourly"))


REFETCH_PLAN_SQL = f"""
WITH marked AS (
    SELECT *, gap_start > lag(gap_end) OVER (PARTITION BY sensor_id ORDER BY gap_start) + INTERVAL 1000 HOUR AS opens
    FROM ({GAP_REPORT_SQL})
)
SELECT sensor_id, min(gap_start) AS date_from, max(gap_end) AS date_to, sum(missing_hours)::bigint AS missing_hours,
    date_diff('hour', date_from, date_to) // 1000 + 2 AS n_pages
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY gap_start) AS nth FROM marked)
GROUP BY sensor_id, nth"""


def network_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of reporting and in-service sensors for each hour of the backfill range.

    A network-wide drop suggests a problem with the API or an extract rather than with the sensors.
    """
    return coverage.compute_network_availability(load(spark, data_dir, "hourly"))


NETWORK_AVAILABILITY_SQL = f"""
WITH serving AS (
    SELECT hour_start, count(*) AS serving FROM (
        SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
        FROM {_DISTINCT_SENSOR_HOURS} GROUP BY sensor_id
    ) GROUP BY ALL
), reporting AS (SELECT hour_start, count(*) AS reporting FROM {_DISTINCT_SENSOR_HOURS} GROUP BY ALL)
SELECT hour_start, coalesce(serving, 0) AS n_in_service, coalesce(reporting, 0) AS n_reporting,
    n_reporting / serving * 100 AS availability_pct
FROM range(timestamptz '2016-01-01 00:00:00Z', timestamptz '2025-08-01 00:00:00Z', INTERVAL 1 HOUR) t (hour_start)
LEFT JOIN serving USING (hour_start) LEFT JOIN reporting USING (hour_start)"""


def approx_distinct_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's row count and approximate distinct hour count, to spot counts inflated by duplicates.

    The estimate is accurate to within a few percent and avoids shuffling the readings.
    """
    return estimates.distinct_hours(load(spark, data_dir, "hourly"))


def approx_reporting_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate the number of reporting sensors per period.

    Distinct counts are not additive but sketches are mergeable, so monthly and yearly rollups need no second scan.
    """
    sketches = build_daily_sketches(
        load(spark, data_dir, "hourly"), Sandbox(spark).table("daily_sketches")
    )
    return estimates.estimate_reporting_sensors(sketches)
