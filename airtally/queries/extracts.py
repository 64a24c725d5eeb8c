"""Queries for planning extracts and staging their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.config import TRIAL_RANGE, TimeRange
from airtally.functions.times import in_time_range
from airtally.operators import extracts, paging
from airtally.operators.summaries import time_range_aggregates, summarise_units
from airtally.plans.extract import ResumableExtract, extract_to_csv
from airtally.queries import sql_parts as sql
from airtally.queries.sandbox import Sandbox
from airtally.sources.csv_files import read_readings_csv, write_readings_csv
from airtally.sources.datasets import load, load_responses
from airtally.sources.staging import read_staged_by_name, stage_by_name

CSV_ROUND_TRIP_COLUMNS = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name in ("units", "pollutant", "datetime_from_local", "datetime_to_local")
)


def extract_hourly_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage readings from the region's PM2.5 sensors as CSV and read them back.

    Runs the full extract as one tracked job: select the sensors, follow pagination, flatten the entries and
    write one directory per extract.
    """
    sandbox = Sandbox(spark)
    sites = load(spark, data_dir, "locations")
    responses = load_responses(spark, data_dir)
    extract_to_csv(sites, responses, sandbox.path("csv"), sandbox.table("job_ledger"))
    return read_readings_csv(spark, sandbox.path("csv"), per_extract=True)


EXTRACT_HOURLY_TO_CSV_SQL = f"""
SELECT extract_id, {sql.READING_SELECT_LIST} FROM (SELECT * REPLACE ({CSV_ROUND_TRIP_COLUMNS}) FROM {sql.EXTRACTED_READINGS})
WHERE sensor_id IN {sql.SELECTED_SENSORS}"""


def resume_extract(
    spark: SparkSession, data_dir: str, save_interval: int | None = None
) -> DataFrame:
    """Stop an extract after its first batch, resume it, and summarise each saved fetch.

    ``save_interval`` is the batch size and defaults to about a third of the sensors.
    """
    responses = load_responses(spark, data_dir)
    if save_interval is None:
        save_interval = (
            paging.filter_hourly_responses(responses)
            .select(*paging.FETCH_KEY)
            .distinct()
            .count()
            // 3
            + 1
        )
    extract_dir = Sandbox(spark).path("extract")
    ResumableExtract(spark, extract_dir).run(responses, save_interval, max_batches=1)

    resumed_extract = ResumableExtract(spark, extract_dir)
    resumed_extract.run(responses, save_interval)
    by_fetch = resumed_extract.readings().groupBy(*paging.FETCH_KEY)
    return by_fetch.agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("n_values"),
        *time_range_aggregates(),
    )


RESUME_EXTRACT_SQL = f"""
SELECT extract_id, sensor_id, count(*) AS n_rows, count(value) AS n_values,
    min(datetime_from_utc) AS first_utc, max(datetime_from_utc) AS last_utc
FROM {sql.EXTRACTED_READINGS} GROUP BY ALL"""


def units_spot_check(
    spark: SparkSession, data_dir: str, time_range: TimeRange = TRIAL_RANGE
) -> DataFrame:
    """Round-trip a short time range through CSV and summarise the units each sensor reports.

    Useful before a long extract to catch inconsistent spellings and confirm that CSV preserves the unit strings.
    """
    csv_dir = Sandbox(spark).path("trial")
    write_readings_csv(
        load(spark, data_dir, "hourly").filter(
            in_time_range(F.col("datetime_from_utc"), time_range)
        ),
        csv_dir,
    )
    return summarise_units(read_readings_csv(spark, csv_dir))


UNITS_SPOT_CHECK_SQL = f"""
SELECT sensor_id, pollutant, units, count(*) AS n_rows,
    min(datetime_from_utc) AS first_utc, max(datetime_from_utc) AS last_utc
FROM (SELECT * REPLACE ({CSV_ROUND_TRIP_COLUMNS}) FROM hourly)
WHERE datetime_from_utc BETWEEN '2016-03-01 00:00:00Z' AND '2016-03-15 00:00:00Z' GROUP BY ALL"""


def stage_extracts_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each extract as Parquet under its name and summarise the staged rows per name.

    Names are built from the prefix, region and dates, so requesting the same extract again overwrites the earlier one.
    """
    staging_dir = Sandbox(spark).path("staging")
    stage_by_name(
        load(spark, data_dir, "staged_hourly"),
        load(spark, data_dir, "extract_requests"),
        staging_dir,
    )
    by_extract = read_staged_by_name(spark, staging_dir).groupBy(
        "extract_name", "extract_id"
    )
    return by_extract.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        *time_range_aggregates(),
    )


STAGE_EXTRACTS_BY_NAME_SQL = """
SELECT concat_ws('_', name_prefix, region_code,
        coalesce(strftime(try_cast(left(date_from, 10) AS date), '%Y%m%d'), 'open'), 'to',
        coalesce(strftime(try_cast(left(date_to, 10) AS date), '%Y%m%d'), 'open')) AS extract_name, staged.*
FROM extract_requests JOIN (
    SELECT extract_id, count(*) AS n_rows, count(DISTINCT sensor_id) AS n_sensors,
        min(datetime_from_utc) AS first_utc, max(datetime_from_utc) AS last_utc
    FROM staged_hourly GROUP BY ALL
) staged USING (extract_id)
QUALIFY row_number() OVER (PARTITION BY extract_name ORDER BY requested_at DESC, extract_id DESC) = 1"""


def extract_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each extract's staged rows fall within its requested time range.

    Returns one row per request. Out-of-range rows mean that the API did not honour the bounds.
    """
    return extracts.audit_staged_ranges(
        load(spark, data_dir, "staged_hourly"),
        load(spark, data_dir, "extract_requests"),
    )


EXTRACT_RANGE_CHECK_SQL = """
SELECT extract_id, from_utc, to_utc, count(ingest_seq) FILTER (place = 0) AS n_undated,
    count(*) FILTER (place = 1) AS n_before, count(*) FILTER (place = 2) AS n_after,
    count(*) FILTER (place = 3) AS n_inside
FROM (
    SELECT extract_id, ingest_seq,
        try_cast(date_from AS timestamptz) AS from_utc, try_cast(date_to AS timestamptz) AS to_utc,
        CASE WHEN datetime_from_utc IS NULL THEN 0 WHEN datetime_from_utc < from_utc THEN 1
            WHEN datetime_from_utc > to_utc THEN 2 ELSE 3 END AS place
    FROM extract_requests LEFT JOIN staged_hourly USING (extract_id)
) GROUP BY ALL"""


def incremental_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark for each listed sensor's next incremental extract.

    The watermark is the end of the latest stored period, or the backfill start for a sensor with no history.
    """
    return extracts.get_incremental_watermarks(
        load(spark, data_dir, "sensor_list"), load(spark, data_dir, "hourly")
    )


INCREMENTAL_WINDOW_SQL = """
SELECT sensor_id, coalesce(max(datetime_to_utc), '2016-01-01 00:00:00Z') AS date_from,
    max(datetime_to_utc) IS NOT NULL AS has_history
FROM (SELECT DISTINCT sensor_id FROM sensor_list) LEFT JOIN hourly USING (sensor_id) GROUP BY ALL"""


def readings_for_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows for the region's PM2.5 sensors within the backfill range.

    Rows are returned unchanged, including duplicates. A sensor listed at several sites does not cause join fan-out.
    """
    return extracts.filter_readings(
        load(spark, data_dir, "hourly"), load(spark, data_dir, "locations")
    )


READINGS_FOR_SENSORS_SQL = f"""
SELECT * FROM hourly WHERE sensor_id IN {sql.SELECTED_SENSORS}
    AND datetime_from_utc BETWEEN '2016-01-01 00:00:00Z' AND '2025-07-31 23:59:59Z'"""
