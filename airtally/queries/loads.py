"""Queries for loading and maintaining the readings and sites tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import schemas
from airtally.config import INCREMENTAL_START
from airtally.operators import arrivals
from airtally.operators.sites import flatten_sites
from airtally.plans import layouts, maintain, push
from airtally.plans.extract import NamedExtract
from airtally.plans.load import backfill, replace_readings
from airtally.queries import sql_parts as sql
from airtally.queries.extracts import CSV_ROUND_TRIP_COLUMNS, INCREMENTAL_WINDOW_SQL
from airtally.queries.sandbox import Sandbox
from airtally.schemas import READING_COLUMNS
from airtally.scratch import checkpoint
from airtally.sources.datasets import load, load_responses, get_table_path
from airtally.sources.tables import Layout, Table, truncate_table


def extract_load_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table from the API responses via CSV and return the ten sensors with the most rows.

    The job fails unless the counts of entries read, lines staged and rows loaded all match.
    """
    sandbox = Sandbox(spark)
    sites = load(spark, data_dir, "locations")
    responses = load_responses(spark, data_dir)
    return backfill(
        sites,
        responses,
        sandbox.path("csv"),
        sandbox.table("readings"),
        sandbox.table("job_ledger"),
    )


EXTRACT_LOAD_VERIFY_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, sensor_id))::int AS position, sensor_id,
    count(*) AS count_records, (sum(count(*)) OVER ())::bigint AS table_rows
FROM {sql.EXTRACTED_READINGS} WHERE sensor_id IN {sql.SELECTED_SENSORS} GROUP BY sensor_id ORDER BY 1 LIMIT 10"""


def pull_and_push_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the listed sensors' latest landed readings to a copy of the readings table and return the inserted rows.

    This is the recurring incremental load. Each sensor resumes from its watermark, and the job ledger records the
    count and time range of the inserted rows.
    """
    sandbox = Sandbox(spark)
    readings_table = replace_readings(
        load(spark, data_dir, "hourly"), sandbox.table("readings")
    ).name
    sensors = load(spark, data_dir, "sensor_list")
    responses = load_responses(spark, data_dir)
    push.push_latest(sensors, responses, readings_table, sandbox.table("job_ledger"))
    return push.read_incremental_rows(spark, readings_table).select(*READING_COLUMNS)


PULL_AND_PUSH_LATEST_SQL = f"""
SELECT {sql.READING_SELECT_LIST}
FROM {sql.EXTRACTED_READINGS} JOIN ({INCREMENTAL_WINDOW_SQL}) USING (sensor_id) ANTI JOIN hourly USING ({sql.KEY_COLUMNS})
WHERE datetime_from_utc >= date_from
QUALIFY row_number() OVER (PARTITION BY {sql.KEY_COLUMNS} ORDER BY response_id, position) = 1"""


def push_staged_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push the staged files to a copy of the readings table and return the inserted rows.

    Only sensor-hours missing from the table are inserted, regardless of age. The first ingested row per key is kept.
    """
    sandbox = Sandbox(spark)
    readings_table = replace_readings(
        load(spark, data_dir, "hourly"), sandbox.table("readings")
    ).name
    push.push_staged(
        spark,
        get_table_path(spark, data_dir, "staged_hourly"),
        readings_table,
        sandbox.table("job_ledger"),
    )
    return push.read_incremental_rows(spark, readings_table).select(
        "ingest_seq", *READING_COLUMNS
    )


PUSH_STAGED_NEW_ROWS_SQL = sql.NEW_STAGED_ROWS


def extract_active_and_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a named CSV extract of the active sites, push it, and return the inserted rows.

    Runs end to end on a copy of the readings table, with the clock fixed just after the end of the backfill range.
    """
    sandbox = Sandbox(spark)
    readings_table = replace_readings(
        load(spark, data_dir, "hourly"), sandbox.table("readings")
    ).name
    sites = load(spark, data_dir, "locations")
    responses = load_responses(spark, data_dir)
    extract = NamedExtract(sandbox.path("staging"))
    push.extract_and_push(
        sites,
        responses,
        extract,
        readings_table,
        sandbox.table("job_ledger"),
        clock=lambda: INCREMENTAL_START,
    )
    return push.read_incremental_rows(spark, readings_table).select(
        F.lit(extract.name).alias("extract_name"), *READING_COLUMNS
    )


EXTRACT_ACTIVE_AND_PUSH_SQL = f"""
SELECT 'air_hourly_ca_20160101_to_20250731' AS extract_name, {sql.READING_SELECT_LIST}
FROM (SELECT * REPLACE ({CSV_ROUND_TRIP_COLUMNS}) FROM {sql.EXTRACTED_READINGS}) ANTI JOIN hourly USING ({sql.KEY_COLUMNS})
WHERE datetime_from_utc BETWEEN '2016-01-01 00:00:00Z' AND '2025-07-31 23:59:59Z' AND sensor_id IN (
    SELECT sensor_id FROM {sql.SENSOR_LISTINGS}
    WHERE listed_as = 'pm25' AND {sql.IN_MAIN_BOX} AND {sql.parse_timestamp("last_utc")} >= '2025-07-25 00:00:00Z'
)
QUALIFY row_number() OVER (PARTITION BY {sql.KEY_COLUMNS} ORDER BY response_id, position) = 1"""


def tracked_backlog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every requested extract into a copy of the readings table and return each run's final ledger row.

    Extracts overlap, so each run counts only the sensor-hours not already stored or inserted by an earlier run.
    """
    sandbox = Sandbox(spark)
    readings_table = replace_readings(
        load(spark, data_dir, "hourly"), sandbox.table("readings")
    ).name
    requests = load(spark, data_dir, "extract_requests")
    staged = load(spark, data_dir, "staged_hourly")
    return push.load_backlog(
        requests, staged, readings_table, sandbox.table("job_ledger")
    ).select(
        "extract_id",
        "job_id",
        "start_time",
        "status",
        "rows_inserted",
        "source_start_time",
        "source_end_time",
    )


TRACKED_BACKLOG_LOAD_SQL = f"""
WITH inserted AS (
    SELECT extract_id, datetime_from_utc, datetime_to_utc
    FROM staged_hourly JOIN extract_requests USING (extract_id) ANTI JOIN hourly USING ({sql.KEY_COLUMNS})
    WHERE {sql.KEY_NOT_NULL}
    QUALIFY row_number() OVER (PARTITION BY {sql.KEY_COLUMNS} ORDER BY requested_at, extract_id, ingest_seq) = 1
)
SELECT extract_id, strftime(requested_at, 'job_%Y%m%d_%H%M%S') AS job_id, requested_at AS start_time,
    'SUCCESS' AS status, count(datetime_from_utc) AS rows_inserted,
    min(datetime_from_utc) AS source_start_time, max(datetime_to_utc) AS source_end_time
FROM extract_requests LEFT JOIN inserted USING (extract_id) GROUP BY ALL"""


def truncate_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored readings into a table, truncate it, and reload it with the staged readings.

    Returns one row of statistics per stage, read from the table itself, to show that truncation preserves the schema.
    """
    table = Table(
        spark, Sandbox(spark).table("readings"), Layout(schemas.READINGS)
    ).ensure()

    def snapshot_stats(stage: str) -> DataFrame:
        df = table.read()
        stats = df.agg(
            F.lit(stage).alias("stage"),
            F.count("*").alias("n_rows"),
            F.count_distinct("sensor_id").alias("n_sensors"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.max("datetime_from_utc").alias("last_utc"),
        )
        return checkpoint(stats)

    table.append(load(spark, data_dir, "hourly"))
    loaded_stats = snapshot_stats("loaded")
    truncate_table(spark, table.name)
    truncated_stats = snapshot_stats("truncated")
    table.append(load(spark, data_dir, "staged_hourly"))
    return arrivals.union_by_name(
        loaded_stats, truncated_stats, snapshot_stats("reloaded")
    )


TRUNCATE_AND_RELOAD_SQL = """
SELECT 'loaded' AS stage, count(*) AS n_rows, count(DISTINCT sensor_id) AS n_sensors, 9 AS n_columns,
    max(datetime_from_utc) AS last_utc FROM hourly
UNION ALL SELECT 'truncated', 0, 0, 9, NULL
UNION ALL SELECT 'reloaded', count(*), count(DISTINCT sensor_id), 9, max(datetime_from_utc) FROM staged_hourly"""


def union_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and staged readings by column name.

    Rows are not deduplicated. Columns that exist only in the staged data are null for stored rows.
    """
    combined = arrivals.union_by_name(
        load(spark, data_dir, "hourly"), load(spark, data_dir, "staged_hourly")
    )
    return combined.select("ingest_seq", "extract_id", "staged_at", *READING_COLUMNS)


UNION_EXTRACTS_SQL = (
    "SELECT * FROM staged_hourly UNION ALL BY NAME SELECT * FROM hourly"
)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate sensor-hours across the stored and staged readings.

    ``conflicting`` distinguishes revised values from plain duplicates, showing whether a merge would change anything.
    """
    return arrivals.duplicate_report(
        load(spark, data_dir, "hourly"), load(spark, data_dir, "staged_hourly")
    )


DUPLICATE_REPORT_SQL = f"""
SELECT {sql.KEY_COLUMNS}, count(*) - count(extract_id) AS n_stored, count(extract_id) AS n_staged,
    min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value,
    coalesce(min_value <> max_value, false) AS conflicting
FROM ({UNION_EXTRACTS_SQL}) WHERE {sql.KEY_NOT_NULL} GROUP BY {sql.KEY_COLUMNS} HAVING count(*) > 1"""


def compact_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored readings to one row per sensor-hour, partitioned by month.

    The first ingested row per key is kept in full. Rows with a null sensor ID or hour are quarantined.
    """
    readings_table = Sandbox(spark).table("readings")
    maintain.compact_into(load(spark, data_dir, "hourly"), readings_table)
    return spark.table(readings_table).drop("loaded_by", "bucket")


COMPACT_HOURLY_SQL = f"SELECT *, strftime(datetime_from_utc, '%Y-%m') AS utc_month FROM {sql.deduplicate_readings('hourly')}"


def upsert_revised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged readings into a compacted copy of the readings table and return each row with its action.

    Unlike a push, an upsert keeps the latest staged version. ``action`` is ``inserted``, ``updated`` or ``kept``.
    """
    stored = arrivals.repartition_by_time_range(
        load(spark, data_dir, "hourly").filter(arrivals.has_sensor_hour_key())
    )
    table = replace_readings(
        arrivals.deduplicate_by_first_arrival(stored),
        Sandbox(spark).table("readings"),
        gathered=True,
    )
    maintain.merge_revisions(load(spark, data_dir, "staged_hourly"), table.name)
    return maintain.with_last_action(table).select(*READING_COLUMNS, "action")


UPSERT_REVISED_READINGS_SQL = f"""
WITH stored AS (SELECT {sql.READING_SELECT_LIST} FROM {sql.deduplicate_readings("hourly")}),
    revised AS (SELECT {sql.READING_SELECT_LIST} FROM {sql.deduplicate_readings("staged_hourly", "DESC")}),
    changed AS (FROM revised EXCEPT FROM stored)
SELECT *, 'inserted' AS action FROM changed ANTI JOIN stored USING ({sql.KEY_COLUMNS})
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN stored USING ({sql.KEY_COLUMNS})
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN changed USING ({sql.KEY_COLUMNS})"""


def merge_location_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed site listing into a copy of the sites table and return each site with its action.

    Matched sites are replaced in full. The listing is partial, so sites missing from it are kept.
    """
    sites_table = Table(spark, Sandbox(spark).table("sites"), layouts.SITES).ensure()
    sites_table.append(load(spark, data_dir, "locations").dropDuplicates(["id"]))
    maintain.merge_site_listing(load(spark, data_dir, "api_pages"), sites_table.name)
    merged = flatten_sites(maintain.with_last_action(sites_table))
    return merged.select(
        "id", "name", "country_code", "lat", "lon", "n_sensors", "last_utc", "action"
    )


MERGE_LOCATION_LISTING_SQL = f"""
WITH stored AS (
    SELECT DISTINCT location_id AS id, location_name AS name, country_code, lat, lon,
        coalesce(len(sensors), 0)::int AS n_sensors, last_utc FROM {sql.SITES}
), listed AS (
    SELECT id, name, country_code, lat, lon, len(sensors)::int AS n_sensors, last_utc FROM {sql.RAW_SITES}
    WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC, position DESC) = 1
)
SELECT *, CASE WHEN id IN (SELECT id FROM stored) THEN 'replaced' ELSE 'inserted' END AS action FROM listed
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN listed USING (id)"""
