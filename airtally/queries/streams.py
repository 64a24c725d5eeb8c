"""Streaming queries, each run by replaying a stored table in batches with a stop and restart in between."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtally.plans.load import replace_readings
from airtally.plans.push import read_incremental_rows
from airtally.queries import sql_parts as sql
from airtally.queries.sandbox import Sandbox
from airtally.schemas import HOURLY, READING_COLUMNS, READING_KEY
from airtally.sources.datasets import load, load_responses
from airtally.sources.staging import read_staged
from airtally.streaming import ingest, monitors
from airtally.streaming.feed import replay


def _run_monitor_stream(
    df: DataFrame, arrival_order: Column, start_stream: Callable[..., StreamingQuery]
) -> DataFrame:
    """Replay ``df`` through a monitor stream and return its output table without the partition columns."""
    spark = df.sparkSession
    sandbox = Sandbox(spark)
    table = sandbox.table("report")
    replay(
        df,
        arrival_order,
        sandbox.path("feed"),
        lambda feed: start_stream(spark, feed, table),
    )
    return spark.table(table).drop("utc_month", "utc_date", "bucket")


def stream_ingest_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged readings into a copy of the readings table and return the inserted rows.

    The result matches a single batch push, regardless of micro-batch boundaries. Each micro-batch is
    recorded as a run in the job ledger.
    """
    sandbox = Sandbox(spark)
    table = replace_readings(
        load(spark, data_dir, "hourly"), sandbox.table("readings")
    ).name
    start_stream = partial(
        ingest.ingest_staged,
        spark,
        table=table,
        ledger_table=sandbox.table("job_ledger"),
    )
    replay(
        load(spark, data_dir, "staged_hourly"),
        F.col("ingest_seq"),
        sandbox.path("feed"),
        start_stream,
    )
    return read_incremental_rows(spark, table).select("ingest_seq", *READING_COLUMNS)


STREAM_INGEST_STAGED_SQL = sql.NEW_STAGED_ROWS


def stream_flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses into staging files, deduplicated by page, and return the staged rows.

    Pages are processed independently: the first usable response for each is kept, and a failed page does
    not exclude later pages.
    """
    sandbox = Sandbox(spark)
    staging_dir = sandbox.path("staging")
    start_stream = partial(
        ingest.flatten_pages,
        spark,
        staging_folder=staging_dir,
        pages_table=sandbox.table("pages"),
    )
    replay(
        load_responses(spark, data_dir),
        F.col("response_id"),
        sandbox.path("feed"),
        start_stream,
    )
    return read_staged(
        spark, staging_dir, f"extract_id string, page int, position int, {HOURLY}"
    ).drop("ingest_seq")


STREAM_FLATTEN_PAGES_SQL = f"SELECT extract_id, page, position, {sql.READING_SELECT_LIST} FROM {sql.flatten_readings(sql.DEDUPLICATED_PAGES)}"


def stream_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each sensor's hourly means from its raw measurements.

    Late-arriving measurements still update their hour, even days later. Duplicates are counted once.
    """
    measurements_df = load(spark, data_dir, "measurements").select(
        "received_at", *READING_KEY, "value"
    )
    return _run_monitor_stream(
        measurements_df, F.unix_micros("received_at"), monitors.hourly_means
    )


STREAM_HOURLY_MEANS_SQL = f"""
SELECT sensor_id, date_trunc('hour', datetime_from_utc) AS hour_start, count(*) AS n_measurements,
    avg(value) AS mean_value, max(value) AS max_value
FROM (SELECT DISTINCT {sql.KEY_COLUMNS}, value FROM measurements WHERE {sql.KEY_NOT_NULL} AND {sql.IS_USABLE_VALUE}) GROUP BY ALL"""


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally track each sensor's latest usable reading from the staged rows.

    Readings are ordered by event time, so a late-arriving older reading never overwrites a newer one.
    """
    staged_df = load(spark, data_dir, "staged_hourly").select(
        "ingest_seq", *READING_KEY, "value", "units", "pollutant"
    )
    return _run_monitor_stream(staged_df, F.col("ingest_seq"), monitors.latest_readings)


STREAM_LATEST_READING_SQL = f"""
SELECT {sql.KEY_COLUMNS}, value, units, pollutant, ingest_seq FROM staged_hourly WHERE {sql.KEY_NOT_NULL} AND {sql.IS_USABLE_VALUE}
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY datetime_from_utc DESC, ingest_seq) = 1"""


def stream_sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the completeness report as readings are loaded.

    Comparing ``distinct_hours`` with ``observations`` shows how many of a sensor's readings are duplicates.
    """
    hourly_df = load(spark, data_dir, "hourly").select(
        "ingest_seq", *READING_KEY, "datetime_from_local"
    )
    return _run_monitor_stream(hourly_df, F.col("ingest_seq"), monitors.sensor_coverage)


STREAM_SENSOR_COVERAGE_SQL = """
SELECT sensor_id, count(datetime_from_local) AS observations, observations / 83999 * 100 AS presence_pct,
    count(DISTINCT datetime_from_utc) AS distinct_hours
FROM hourly WHERE sensor_id IS NOT NULL GROUP BY sensor_id"""


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's measurements to show when it is online.

    A gap of more than 30 minutes starts a new session. A late measurement can fill a gap and merge two sessions.
    """
    measurements_df = load(spark, data_dir, "measurements").select(
        "received_at", *READING_KEY
    )
    return _run_monitor_stream(
        measurements_df, F.unix_micros("received_at"), monitors.reporting_sessions
    )


STREAM_REPORTING_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, datetime_from_utc > lag(datetime_from_utc) OVER w + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT {sql.KEY_COLUMNS} FROM measurements WHERE {sql.KEY_NOT_NULL})
    WINDOW w AS (PARTITION BY sensor_id ORDER BY datetime_from_utc)
)
SELECT sensor_id, min(datetime_from_utc) AS first_utc, max(datetime_from_utc) AS last_utc, count(*) AS n_times
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY datetime_from_utc) AS nth FROM marked)
GROUP BY sensor_id, nth"""


def stream_region_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each region and hour in which incoming readings show high PM2.5.

    ``n_sensors`` distinguishes a single faulty sensor from a region-wide smoke event. Revised readings never
    retract an alert.
    """
    sites_df = load(spark, data_dir, "locations")
    boxes_df = load(spark, data_dir, "region_boxes")
    staged_df = load(spark, data_dir, "staged_hourly").select(
        "ingest_seq", *READING_KEY, "value", "pollutant"
    )
    return _run_monitor_stream(
        staged_df,
        F.col("ingest_seq"),
        partial(monitors.region_alerts, sites=sites_df, boxes=boxes_df),
    )


STREAM_REGION_ALERTS_SQL = f"""
SELECT region_code, date_trunc('hour', datetime_from_utc) AS hour_start, count(DISTINCT sensor_id) AS n_sensors,
    max(value) AS max_value
FROM staged_hourly JOIN {sql.REGION_MEMBERS} USING (sensor_id)
WHERE {sql.KEY_NOT_NULL} AND pollutant = 'pm25' AND isfinite(value) AND value > 35 GROUP BY ALL"""


def stream_open_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally track the runs in the job ledger that started but never finished.

    A run is ``superseded`` if the same job has started again since, meaning it crashed and is not just slow.
    """
    written_at = F.unix_micros(F.coalesce("end_time", "start_time"))
    return _run_monitor_stream(
        load(spark, data_dir, "job_ledger"), written_at, monitors.open_runs
    )


STREAM_OPEN_RUNS_SQL = """
SELECT job_id, job_name, start_time,
    EXISTS (FROM job_ledger later WHERE later.job_name = run.job_name AND later.start_time > run.start_time)
        AS superseded
FROM (SELECT job_id, job_name, start_time FROM job_ledger GROUP BY ALL HAVING bool_and(status = 'RUNNING')) run"""
