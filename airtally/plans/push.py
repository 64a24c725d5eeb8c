"""Idempotent incremental loads that append new readings without modifying existing rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.balance import broadcast_if_small
from airtally.config import (
    BACKFILL_RANGE,
    MAX_SITE_AGE,
    MAX_PAGES,
    SAVE_INTERVAL,
    Selection,
)
from airtally.functions.names import job_id
from airtally.functions.times import format_utc
from airtally.operators import paging
from airtally.operators.arrivals import (
    deduplicate_by_first_arrival,
    has_sensor_hour_key,
)
from airtally.operators.csv_checks import EMPTY, GOOD
from airtally.operators.extracts import get_incremental_watermarks
from airtally.operators.ranking import iter_batches
from airtally.plans import layouts
from airtally.plans.extract import NamedExtract
from airtally.plans.land import ingest_hourly_pages, read_hourly_responses
from airtally.plans.ledger import (
    Clock,
    Ledger,
    Run,
    load_metric_aggregates,
    run_metric_aggregates,
    utc_now,
)
from airtally.plans.load import validate_csv_lines
from airtally.schemas import READING_COLUMNS, RUN_KEY
from airtally.scratch import Scratch, checkpoint
from airtally.sources.csv_files import with_ingest_seq, read_readings_csv
from airtally.sources.service import ApiConfig
from airtally.sources.staging import read_staged
from airtally.sources.tables import Footprint, Table

log = logging.getLogger(__name__)

NULL_KEY = "null_key"

_BACKLOG_JOB_PREFIX = "backlog_load/"
_RUN_ORDER = ("start_time", "extract_id")


@dataclass(frozen=True)
class PushReport:
    """Counts of staged rows or lines by outcome. They sum to the input total."""

    rows_inserted: int
    duplicates_skipped: int
    null_keys: int
    bad_lines: int = 0


def read_incremental_rows(spark: SparkSession, table: str) -> DataFrame:
    """Read the rows added to a readings table since its bulk load."""
    return (
        Table(spark, table, layouts.READINGS)
        .read()
        .filter(F.col("loaded_by").isNotNull())
    )


def quarantine_null_keys(df: DataFrame, table: str) -> None:
    """Append rows with a null sensor or hour to the rejects table, without duplicates.

    Null keys never match in a join, so these rows would otherwise be treated as new on every run.
    """
    rejected = df.filter(~has_sensor_hour_key()).select(
        "ingest_seq", *READING_COLUMNS, F.lit(NULL_KEY).alias("reject_reason")
    )
    Table(
        df.sparkSession, layouts.rejects_table_name(table), layouts.REJECTED_READINGS
    ).ensure().top_up(rejected.distinct())


def append_new_readings(
    df: DataFrame, readings: Table, order_by: Sequence[str] = ("ingest_seq",)
) -> tuple[Footprint, dict[str, int]]:
    """Append the first arrival of each sensor-hour not already in the table, and quarantine rows with null keys.

    ``df`` must include ``loaded_by``. Returns its write scope and the ``run_metric_aggregates`` of the appended rows.
    """
    scope = readings.footprint(df)
    if scope.n_keyless:
        quarantine_null_keys(df, readings.name)
    return scope, readings.append_new(
        deduplicate_by_first_arrival(df, order_by), scope.near, *run_metric_aggregates()
    )


def push_staged(
    spark: SparkSession,
    staging_folder: str,
    table: str,
    ledger_table: str,
    clock: Clock = utc_now,
) -> PushReport:
    """Append the first arrival of each new sensor-hour in the Parquet staging files, including late-arriving data."""
    with Ledger(spark, ledger_table, clock).track("push_staged", notes=table) as run:
        return _push_rows(
            read_staged(spark, staging_folder).withColumn(
                "loaded_by", F.lit(run.label)
            ),
            table,
            run,
        )


def push_csv(
    spark: SparkSession,
    csv_folder: str,
    table: str,
    ledger_table: str,
    clock: Clock = utc_now,
) -> PushReport:
    """Append new sensor-hours from the CSV files under a folder, parsing each file with its own header.

    Deduplication keeps the first line by file name and line number. ``loaded_by`` holds the run label and file name.
    Malformed and null-key lines are quarantined once each; valid lines are loaded no matter how many are rejected.
    """
    outcome = F.col("outcome")
    is_valid = (outcome == GOOD) & has_sensor_hour_key()
    has_null_key = (outcome == GOOD) & ~has_sensor_hour_key()
    with Ledger(spark, ledger_table, clock).track(
        "push_csv", notes=table
    ) as run, Scratch(spark) as scratch:
        lines = validate_csv_lines(
            spark, csv_folder, scratch, with_text=~is_valid
        ).filter(outcome != EMPTY)
        rejected = lines.filter(~is_valid).withColumn(
            "outcome", F.when(has_null_key, NULL_KEY).otherwise(outcome)
        )
        Table(
            spark, layouts.bad_lines_table_name(table), layouts.REJECTED_LINES
        ).ensure().top_up(rejected)
        n_null_keys, n_bad_lines = rejected.agg(
            F.count_if(outcome == NULL_KEY), F.count_if(outcome != NULL_KEY)
        ).first()

        loaded_by = F.concat_ws(" ", F.lit(run.label), "file_name")
        report = _push_rows(
            lines.filter(is_valid).withColumn("loaded_by", loaded_by), table, run
        )
    log.info("set %d lines of %s aside", n_null_keys + n_bad_lines, csv_folder)
    return replace(report, null_keys=n_null_keys, bad_lines=n_bad_lines)


def extract_and_push(
    sites: DataFrame,
    responses: DataFrame,
    extract: NamedExtract,
    table: str,
    ledger_table: str,
    selection: Selection = Selection(),
    max_site_age: timedelta | None = MAX_SITE_AGE,
    clock: Clock = utc_now,
    page_cap: int = MAX_PAGES,
) -> PushReport:
    """Stage a named CSV extract and append its new readings in a single tracked run.

    Only sites that reported within ``max_site_age`` of the run start are included; ``None`` disables this filter.
    """
    spark = responses.sparkSession
    with Ledger(spark, ledger_table, clock).track(
        "extract_and_push", extract.name
    ) as run, Scratch(spark) as scratch:
        if max_site_age is not None:
            selection = replace(selection, active_since=run.start_time - max_site_age)
        extract.stage(sites, responses, selection, page_cap)
        staged = with_ingest_seq(read_readings_csv(spark, extract.folder), scratch)
        return _push_rows(staged.withColumn("loaded_by", F.lit(run.label)), table, run)


def push_latest(
    sensors: DataFrame,
    responses: DataFrame,
    table: str,
    ledger_table: str,
    clock: Clock = utc_now,
    default_from: datetime = BACKFILL_RANGE.start,
    page_cap: int = MAX_PAGES,
) -> Run:
    """Append each given sensor's readings at or after its watermark directly from ``responses``, without staging."""
    spark = responses.sparkSession
    with Ledger(spark, ledger_table, clock).track("push_latest", notes=table) as run:
        readings = Table(spark, table, layouts.READINGS).ensure()
        watermarks = broadcast_if_small(
            get_incremental_watermarks(
                sensors, get_sensor_watermarks(readings), default_from
            )
        )
        _append_since_watermarks(responses, watermarks, readings, run, page_cap)
    return run


def pull_and_push(
    sensors: DataFrame,
    service: ApiConfig,
    responses_table: str,
    table: str,
    ledger_table: str,
    clock: Clock = utc_now,
    default_from: datetime = BACKFILL_RANGE.start,
    save_interval: int | None = SAVE_INTERVAL,
) -> Run:
    """Run the recurring incremental load: fetch each given sensor's readings since its watermark and append them.

    Responses are first persisted to ``responses_table`` with the run label as their extract ID. Fetch counts
    by stop reason are recorded in the ledger notes, and the run fails if no request succeeded.
    """
    spark = sensors.sparkSession
    with Ledger(spark, ledger_table, clock).track("pull_and_push", notes=table) as run:
        readings = Table(spark, table, layouts.READINGS).ensure()
        watermarks = broadcast_if_small(
            get_incremental_watermarks(
                sensors, get_sensor_watermarks(readings), default_from
            )
        )
        request_columns = {
            "extract_id": F.lit(run.label),
            "date_from": format_utc("date_from"),
            "date_to": F.lit(""),
        }
        fetch_counts = ingest_hourly_pages(
            watermarks.withColumns(request_columns),
            responses_table,
            service,
            save_interval,
        )
        run.notes = f"{table}; fetches by the reason they stopped: {fetch_counts}"
        _append_since_watermarks(
            read_hourly_responses(spark, responses_table, run.label),
            watermarks,
            readings,
            run,
            service.page_cap,
        )
    return run


def get_sensor_watermarks(readings: Table) -> DataFrame:
    """Return the latest ``datetime_to_utc`` per ``sensor_id`` and partition of a readings table.

    Watermarks are cached in a small companion table along with their partition version, so only partitions
    modified since the last call are scanned, regardless of which writer modified them.
    """
    spark = readings.spark
    watermarks_table = Table(
        spark, layouts.watermarks_table_name(readings.name), layouts.SENSOR_WATERMARKS
    ).ensure()
    cached_versions = dict(
        watermarks_table.read().select("part", "version").distinct().collect()
    )
    versions = readings.versions()
    if cached_versions != versions:
        changed = readings.read(
            [
                partition
                for partition, version in versions.items()
                if cached_versions.get(partition) != version
            ]
        )
        grouped = changed.groupBy(readings.partition_name().alias("part"), "sensor_id")
        recomputed = grouped.agg(F.max("datetime_to_utc").alias("datetime_to_utc"))
        versions_arrow = pa.table(
            {"part": list(versions), "version": list(versions.values())}
        )
        versions_df = spark.createDataFrame(
            versions_arrow, "part string, version string"
        )
        watermarks_table.rewrite(
            watermarks_table.read()
            .join(versions_df, versions_df.columns, "left_semi")
            .unionByName(recomputed.join(versions_df, "part"))
        )
    return watermarks_table.read()


def load_backlog(
    requests: DataFrame,
    staged: DataFrame,
    table: str,
    ledger_table: str,
    clock: Clock = utc_now,
    runs_per_pass: int | None = None,
) -> DataFrame:
    """Load each requested extract as its own tracked run and return the runs' final ledger rows.

    Runs are ordered by ``requested_at``, then ``extract_id``, and each sensor-hour is attributed to the first run
    that supplies it. Each pass over the table processes a batch of ``runs_per_pass`` runs (all, by default).
    If a batch fails, its runs are retried individually, so a bad extract fails only its own run. The first error
    is raised after all runs are closed; a restart skips runs that already succeeded.
    """
    ledger = Ledger(staged.sparkSession, ledger_table, clock)
    runs = requests.select(
        "extract_id",
        job_id(F.col("requested_at")).alias("job_id"),
        F.concat(F.lit(_BACKLOG_JOB_PREFIX), "extract_id").alias("job_name"),
        F.col("requested_at").alias("start_time"),
    )
    pending = runs.join(ledger.successes(), list(RUN_KEY), "left_anti")
    errors = []
    for batch in iter_batches(pending, _RUN_ORDER, runs_per_pass):
        ledger.open_all(batch)
        errors += _load_and_close_runs(batch, staged, table, ledger)
    if errors:
        raise errors[0]
    return runs.join(ledger.successes(), list(RUN_KEY))


def _push_rows(
    df: DataFrame, table: str, run: Run, order_by: Sequence[str] = ("ingest_seq",)
) -> PushReport:
    scope, metrics = append_new_readings(
        df, Table(df.sparkSession, table, layouts.READINGS).ensure(), order_by
    )
    run.note(**metrics)
    report = PushReport(
        run.rows_inserted, scope.n_keyed - run.rows_inserted, scope.n_keyless
    )
    log.info("pushed to %s: %s", table, report)
    return report


def _append_since_watermarks(
    responses: DataFrame,
    watermarks: DataFrame,
    readings: Table,
    run: Run,
    page_cap: int,
) -> None:
    """Append the first arrival of each new sensor-hour that starts at or after the sensor's ``date_from`` watermark."""
    pages = paging.get_page_status(
        responses, page_cap, only=watermarks.select("sensor_id")
    )
    entries = paging.entries_read(responses, pages).join(watermarks, "sensor_id")
    incremental = entries.filter("datetime_from_utc >= date_from").select(
        *paging.ENTRY_ORDER, "ingest_seq", *READING_COLUMNS
    )
    with Scratch(responses.sparkSession) as scratch:
        labelled = scratch.snapshot(incremental).withColumn(
            "loaded_by", F.lit(run.label)
        )
        _push_rows(labelled, readings.name, run, paging.ENTRY_ORDER)


def _load_and_close_runs(
    runs: DataFrame, staged: DataFrame, table: str, ledger: Ledger
) -> list[Exception]:
    """Load open runs as a batch, retrying them individually on failure. Close every run and return any errors."""
    try:
        run_metrics = _load_runs(runs, staged, table)
    except Exception as error:
        if runs.count() > 1:
            single_runs = iter_batches(runs, _RUN_ORDER, 1)
            return [
                failure
                for run in single_runs
                for failure in _load_and_close_runs(run, staged, table, ledger)
            ]
        ledger.close_all(runs, error)
        return [error]
    except BaseException as interruption:
        ledger.close_all(runs, interruption)
        raise
    ledger.close_all(run_metrics)
    return []


def _load_runs(runs: DataFrame, staged: DataFrame, table: str) -> DataFrame:
    """Append the runs' new rows and return the runs with their load metrics.

    Metrics are computed from the table, so they include rows appended by an earlier interrupted attempt.
    """
    readings = Table(staged.sparkSession, table, layouts.READINGS).ensure()
    labels = runs.select(
        "extract_id", "start_time", F.col("job_name").alias("loaded_by")
    )
    staged = staged.filter(
        F.col("extract_id").between(
            *runs.agg(F.min("extract_id"), F.max("extract_id")).first()
        )
    )
    labelled = staged.join(broadcast_if_small(labels, row_weight=4), "extract_id")
    scope, _ = append_new_readings(labelled, readings, (*_RUN_ORDER, "ingest_seq"))

    inserted = readings.read(scope.partitions).filter(
        F.col("loaded_by").startswith(_BACKLOG_JOB_PREFIX)
    )
    metrics = inserted.groupBy(F.col("loaded_by").alias("job_name")).agg(
        *load_metric_aggregates()
    )
    return checkpoint(
        runs.join(metrics, "job_name", "left").fillna({"rows_inserted": 0})
    )
