"""Queries that maintain and report on the job ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators import runs
from airtally.operators.arrivals import union_by_name
from airtally.plans import fetch_runs
from airtally.plans.ledger import LEDGER_LAYOUT, Ledger
from airtally.queries import sql_parts as sql
from airtally.queries.sandbox import Sandbox
from airtally.schemas import LEDGER_COLUMNS, LEDGER_TYPES, RUN_KEY, to_ddl
from airtally.scratch import checkpoint
from airtally.sources.datasets import load, load_responses
from airtally.sources.tables import Layout, Table, drop_table

_LEGACY_LEDGER_COLUMNS = LEDGER_COLUMNS[:6]


def recreate_ledger_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a six-column ledger to the ten-column schema by dropping and recreating it, returning stats per stage.

    The stages show why the drop is needed: calling ``ensure()`` on an existing table leaves its schema unchanged.
    """
    history = load(spark, data_dir, "job_ledger")
    table = Table(spark, Sandbox(spark).table("job_ledger"), LEDGER_LAYOUT)

    def snapshot_stats(stage: str) -> DataFrame:
        ledger_df = table.read()
        stats = ledger_df.agg(
            F.lit(stage).alias("stage"),
            F.count("*").alias("n_rows"),
            F.count_distinct(*RUN_KEY).alias("n_runs"),
            F.lit(",".join(ledger_df.columns)).alias("column_names"),
        )
        return checkpoint(stats)

    legacy_spec = Layout(
        to_ddl({name: LEDGER_TYPES[name] for name in _LEGACY_LEDGER_COLUMNS})
    )
    Table(spark, table.name, legacy_spec).ensure().append(history)
    legacy_stats = snapshot_stats("old")
    table.ensure()
    ensured_stats = snapshot_stats("ensured")
    drop_table(spark, table.name)
    table.ensure()
    recreated_stats = snapshot_stats("recreated")
    Ledger(spark, table.name).append(history)
    return union_by_name(
        legacy_stats, ensured_stats, recreated_stats, snapshot_stats("refilled")
    )


RECREATE_LEDGER_TABLE_SQL = f"""
SELECT stage, filled * (SELECT count(*) FROM job_ledger) AS n_rows,
    filled * (SELECT count(DISTINCT (job_id, job_name, start_time)) FROM job_ledger) AS n_runs, column_names
FROM (VALUES
    ('old', 1, '{",".join(_LEGACY_LEDGER_COLUMNS)}'), ('ensured', 1, '{",".join(_LEGACY_LEDGER_COLUMNS)}'),
    ('recreated', 0, '{",".join(LEDGER_COLUMNS)}'), ('refilled', 1, '{",".join(LEDGER_COLUMNS)}')
) stages (stage, filled, column_names)"""


def job_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ledger to one row per run with its current state.

    A terminal status supersedes the initial entry, so a run that still shows ``RUNNING`` was never closed.
    """
    return runs.get_current_run_state(load(spark, data_dir, "job_ledger"))


JOB_CURRENT_STATE_SQL = """
SELECT *, count(*) OVER (PARTITION BY job_id, job_name, start_time) AS n_entries FROM job_ledger
QUALIFY row_number() OVER (
    PARTITION BY job_id, job_name, start_time
    ORDER BY status = 'RUNNING', end_time DESC NULLS LAST, status, notes, error_message, rows_inserted,
        source_start_time, source_end_time
) = 1"""


def recent_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of the ten most recently started runs.

    Use it as a quick health check that scheduled jobs are running and succeeding.
    """
    return runs.get_recent_runs(load(spark, data_dir, "job_ledger"))


RECENT_JOBS_SQL = f"""
SELECT (row_number() OVER (ORDER BY start_time DESC, job_id, job_name))::int AS position, * EXCLUDE (n_entries)
FROM ({JOB_CURRENT_STATE_SQL}) ORDER BY 1 LIMIT 10"""


def job_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise run outcomes, rows loaded and duration per job and month.

    Duration is reported as a median so that a few hung runs do not skew it.
    """
    return runs.compute_run_stats(load(spark, data_dir, "job_ledger"))


JOB_RUN_STATS_SQL = f"""
SELECT job_name, date_trunc('month', start_time)::date AS month_start, count(*) AS n_runs,
    count(*) FILTER (status = 'SUCCESS') AS n_success, count(*) FILTER (status = 'FAILED') AS n_failed,
    count(*) FILTER (status = 'RUNNING') AS n_running,
    coalesce(sum(rows_inserted) FILTER (status = 'SUCCESS'), 0)::bigint AS rows_inserted,
    median((epoch_us(end_time) - epoch_us(start_time)) / 1e6) FILTER (end_time >= start_time) AS median_seconds
FROM ({JOB_CURRENT_STATE_SQL}) GROUP BY ALL"""


def unloaded_source_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source time ranges that no successful run of a job has loaded.

    Returns one row per job and gap. These gaps come from failed or skipped runs.
    """
    return runs.find_unloaded_ranges(load(spark, data_dir, "job_ledger"))


UNLOADED_SOURCE_RANGES_SQL = """
SELECT job_name,
    max(source_end_time) OVER (
        PARTITION BY job_name ORDER BY source_start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS gap_start,
    source_start_time AS gap_end
FROM job_ledger WHERE status = 'SUCCESS' AND source_start_time < source_end_time QUALIFY gap_start < gap_end"""


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started while an earlier run of the same job was still in progress.

    ``busy_until`` is the latest end time of the overlapping closed runs. ``earlier_unclosed`` flags an earlier run
    from the previous 24 hours that was never closed. Frequent overlaps mean the schedule interval is too short.
    """
    return runs.find_overlapping_runs(load(spark, data_dir, "job_ledger"))


OVERLAPPING_RUNS_SQL = f"""
WITH runs AS ({JOB_CURRENT_STATE_SQL})
SELECT run.job_id, run.job_name, run.start_time,
    max(earlier.end_time) FILTER (earlier.status <> 'RUNNING') AS busy_until,
    bool_or(earlier.status = 'RUNNING') AS earlier_unclosed
FROM runs run JOIN runs earlier USING (job_name)
WHERE earlier.start_time < run.start_time
    AND run.start_time < if(earlier.status = 'RUNNING', earlier.start_time + INTERVAL 24 HOUR, earlier.end_time)
GROUP BY ALL"""


def close_fetch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each landed extract and catalogue fetch as a ledger run, and return its final status.

    A run fails if all its requests failed or if any listing page failed. A failed sensor page is only a warning.
    """
    sandbox = Sandbox(spark)
    responses = union_by_name(
        load_responses(spark, data_dir), load(spark, data_dir, "catalog_pages")
    )
    result = fetch_runs.close_fetch_runs(
        responses, sandbox.table("job_ledger"), sandbox.table("lost_requests")
    )
    summary_columns = (
        "reason",
        "n_requests",
        "n_lost",
        "n_sensors_warned",
        "last_http_status",
    )
    return result.runs.select(
        "extract_id", "endpoint", F.col("status").alias("run_status"), *summary_columns
    )


CLOSE_FETCH_RUNS_SQL = f"""
WITH requests AS (
    SELECT extract_id, endpoint, sensor_id, page, NOT bool_or({sql.IS_VALID_RESPONSE}) AS lost, max(response_id) AS last_id,
        last(status ORDER BY response_id) AS last_status
    FROM (FROM api_pages UNION ALL BY NAME FROM catalog_pages) GROUP BY extract_id, endpoint, sensor_id, page
), runs AS (
    SELECT extract_id, endpoint,
        CASE WHEN bool_and(lost) THEN 'all_lost' WHEN NOT bool_or(lost) THEN NULL
            WHEN endpoint IN ('locations', 'countries', 'parameters') THEN 'listing_lost'
            ELSE 'some_lost' END AS reason,
        count(*) AS n_requests, count(*) FILTER (lost) AS n_lost,
        count(DISTINCT sensor_id) FILTER (lost) AS n_sensors_warned,
        last(last_status ORDER BY last_id) FILTER (lost) AS last_http_status
    FROM requests GROUP BY extract_id, endpoint
)
SELECT extract_id, endpoint, if(reason <> 'some_lost', 'FAILED', 'SUCCESS') AS run_status,
    * EXCLUDE (extract_id, endpoint)
FROM runs"""
