"""Tests for streaming jobs with late data, duplicates and micro-batch retries after a failure."""

from __future__ import annotations

import os
import time
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airtally import schemas
from airtally.operators.runs import get_current_run_state
from airtally.plans import layouts
from airtally.sources.staging import read_staged
from airtally.sources.tables import Table
from airtally.streaming import ingest, monitors
from airtally.streaming.feed import FileStreamSource, replay
from tests.builders import (
    make_arrow_table,
    at,
    make_api_entry,
    list_table_files,
    get_parent_dirs,
    make_df,
    page,
    reading,
    collect_rows,
    site,
    sites,
    make_ticking_clock,
    collect_values,
)
from tests.faults import stopped_at


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "inbox").mkdir()
    return FileStreamSource(
        str(tmp_path / "inbox"),
        str(tmp_path / "checkpoint"),
        max_files_per_batch=1,
        state_partitions=2,
    )


@pytest.fixture
def deliver(spark, feed):
    """Return a function that writes a Parquet file to the stream's input directory.

    Each file forms its own micro-batch and, by default, has a later modification time than the previous one.
    """
    timestamps = count(int(time.time()) - 100)

    def write_file(schema, *rows, days_old=0):
        mtime = next(timestamps) - days_old * 86400
        path = f"{feed.folder}/{mtime}.parquet"
        pq.write_table(make_arrow_table(schema, rows), path)
        os.utime(path, (mtime, mtime))

    return write_file


def run_with_batch_retry(start_query, method_name, call):
    """Fail the stream right after a table write, then restart it so that the micro-batch is retried."""
    with stopped_at(Table, method_name, call, after=True):
        start_query().awaitTermination()
    start_query().awaitTermination()


def current(spark, table):
    spark.catalog.refreshTable(table)
    return spark.table(table)


def test_ingests_staged_rows_exactly_once_and_records_a_run_per_batch(
    spark, sandbox, feed, deliver
):
    table = sandbox.table("readings")
    ledger_table = sandbox.table("ledger")
    deliver(
        schemas.STAGED_HOURLY,
        reading(1, at(0), 2.0, ingest_seq=2),
        reading(1, at(0), 1.0, ingest_seq=1),
    )
    late_row = reading(1, at(days=-3000), 4.0, ingest_seq=4)
    null_key_row = reading(None, at(0), 5.0, ingest_seq=5)
    deliver(
        schemas.STAGED_HOURLY,
        reading(1, at(0), 3.0, ingest_seq=3),
        late_row,
        null_key_row,
    )
    run_with_batch_retry(
        partial(
            ingest.ingest_staged, spark, feed, table, ledger_table, make_ticking_clock()
        ),
        "append_new",
        call=2,
    )

    assert collect_values(current(spark, table), "value") == [1, 4]
    assert collect_values(
        current(spark, layouts.rejects_table_name(table)), "value"
    ) == [5]
    runs = collect_rows(
        get_current_run_state(current(spark, ledger_table)), "status", "rows_inserted"
    )
    assert runs == [("FAILED", None), ("SUCCESS", 1), ("SUCCESS", 1)]


def test_stages_page_exactly_once_when_stream_fails_after_recording_it(
    spark, sandbox, feed, deliver
):
    staging_path = sandbox.path("staging")
    pages_table = sandbox.table("pages")
    deliver(
        schemas.API_PAGES,
        page(1, 1, response_id=1),
        page(1, 2, make_api_entry(at(0), 2), response_id=2, status=500),
    )
    deliver(
        schemas.API_PAGES,
        page(1, 1, make_api_entry(at(0), 3), response_id=3),
        page(1, 2, make_api_entry(at(0), 4), response_id=4),
    )
    run_with_batch_retry(
        partial(ingest.flatten_pages, spark, feed, staging_path, pages_table),
        "append_new",
        call=4,
    )

    assert collect_values(read_staged(spark, staging_path), "value") == [4]
    assert collect_values(
        current(spark, layouts.rejects_table_name(pages_table)), "response_id"
    ) == [2]


def test_hourly_means_include_late_rows_and_ignore_duplicates(
    spark, sandbox, feed, deliver
):
    table = sandbox.table("means")
    deliver(schemas.MEASUREMENTS, reading(1, at(0), 0.0), reading(1, at(days=9), 1.0))
    deliver(schemas.MEASUREMENTS, reading(1, at(0), -0.0), reading(1, at(days=9), 3.0))
    deliver(schemas.MEASUREMENTS, reading(1, at(0.5), 6.0))
    run_with_batch_retry(
        partial(monitors.hourly_means, spark, feed, table), "upsert", call=2
    )

    means = collect_rows(
        current(spark, table), "hour_start", "n_measurements", "mean_value"
    )
    assert means == [(at(0), 2, 3.0), (at(days=9), 2, 2.0)]


@pytest.mark.parametrize(
    "stream",
    [monitors.hourly_means, monitors.reporting_sessions, monitors.sensor_coverage],
)
def test_late_row_updates_one_partition_per_table_without_state_store(
    spark, sandbox, feed, deliver, many_buckets, stream
):
    tables = sandbox.table("report"), sandbox.table("report_seen")
    deliver(
        schemas.HOURLY,
        *(
            reading(sensor_id, at(days=day))
            for sensor_id in (1, 2, 3)
            for day in (9, 10, 50)
        ),
    )
    stream(spark, feed, tables[0]).awaitTermination()
    files_before = [list_table_files(spark, table) for table in tables]

    deliver(schemas.HOURLY, reading(1, at(0.25, days=9)))
    stream(spark, feed, tables[0]).awaitTermination()
    for table, files in zip(tables, files_before):
        assert (
            len(get_parent_dirs(files)) >= 3
            and len(get_parent_dirs(files ^ list_table_files(spark, table))) == 1
        )
    assert not os.path.exists(f"{feed.checkpoint}/state")


def test_latest_readings_use_event_time_not_file_modification_time(
    spark, sandbox, feed, deliver
):
    table = sandbox.table("latest")
    deliver(
        schemas.STAGED_HOURLY,
        reading(1, at(5), 1.0, ingest_seq=1),
        reading(2, at(5), 2.0, ingest_seq=2),
    )
    monitors.latest_readings(spark, feed, table).awaitTermination()
    older_and_newer_rows = reading(1, at(4), 3.0, ingest_seq=3), reading(
        2, at(6), 4.0, ingest_seq=4
    )
    deliver(schemas.STAGED_HOURLY, *older_and_newer_rows, days_old=400)
    monitors.latest_readings(spark, feed, table).awaitTermination()
    assert collect_values(current(spark, table), "value") == [1, 4]


def test_sensor_coverage_distinguishes_duplicates_from_new_hours(
    spark, sandbox, feed, deliver
):
    table = sandbox.table("coverage")
    deliver(
        schemas.HOURLY, *(reading(1, at(hour)) for hour in range(600)), reading(2, None)
    )
    deliver(
        schemas.HOURLY,
        reading(1, at(63)),
        reading(1, at(63.5)),
        reading(1, at(63 + 512 * 9)),
        reading(2, None),
    )
    run_with_batch_retry(
        partial(monitors.sensor_coverage, spark, feed, table), "upsert", call=2
    )
    assert collect_rows(
        current(spark, table), "sensor_id", "observations", "distinct_hours"
    ) == [(1, 603, 602), (2, 0, 0)]


def test_late_measurement_merges_sessions_across_year_boundary(
    spark, sandbox, feed, deliver
):
    table = sandbox.table("sessions")
    deliver(
        schemas.MEASUREMENTS,
        reading(1, at(-0.5)),
        reading(1, at(0.5)),
        reading(1, at(1.01)),
    )
    deliver(schemas.MEASUREMENTS, reading(1, at(0)), reading(1, at(0.5)))
    deliver(schemas.MEASUREMENTS, reading(1, at(0)))
    run_with_batch_retry(
        partial(monitors.reporting_sessions, spark, feed, table), "rewrite", call=2
    )

    sessions = collect_rows(current(spark, table), "first_utc", "last_utc", "n_times")
    assert sessions == [(at(-0.5), at(0.5), 3), (at(1.01), at(1.01), 1)]


def test_revised_reading_updates_alert_without_double_counting_sensor(
    spark, sandbox, feed, deliver
):
    table = sandbox.table("alerts")
    sites_df = sites(spark, site(1, 1.0, 1.0, 1, 2), site(2, 1.5, 1.5, 1))
    boxes_df = make_df(spark, schemas.REGION_BOXES, [("box", 1.0, 2.0, 1.0, 2.0)])
    deliver(schemas.STAGED_HOURLY, reading(1, at(0), 40.0), reading(2, at(0), 35.0))
    deliver(
        schemas.STAGED_HOURLY,
        reading(1, at(0.5), 50.0),
        reading(1, at(0), 1.0),
        reading(3, at(0), 99.0),
    )
    run_with_batch_retry(
        partial(monitors.region_alerts, spark, feed, table, sites_df, boxes_df),
        "upsert",
        call=2,
    )
    assert collect_rows(
        current(spark, table), "hour_start", "n_sensors", "max_value"
    ) == [(at(0), 1, 50.0)]


def test_open_runs_are_updated_after_each_batch(spark, sandbox, feed, deliver):
    def process_events(*events):
        rows = (
            {
                "job_id": f"j{n}",
                "job_name": "load",
                "start_time": at(n),
                "status": status,
            }
            for n, status in events
        )
        deliver(schemas.JOB_LEDGER, *rows)
        monitors.open_runs(spark, feed, sandbox.table("open")).awaitTermination()
        return collect_rows(
            current(spark, sandbox.table("open")), "job_id", "superseded"
        )

    assert process_events((1, "FAILED"), (2, "RUNNING")) == [("j2", False)]
    assert process_events((1, "RUNNING"), (3, "SUCCESS")) == [("j2", True)]
    assert process_events((2, "SUCCESS")) == []


def test_replay_emits_ordered_batches_and_restarts_with_pending_input(spark, sandbox):
    batches, batch_counts_at_start = [], []
    original_conf = spark.conf.getAll

    def start_query(feed):
        batch_counts_at_start.append(len(batches))
        return feed.start(
            feed.read(spark, "id bigint"),
            lambda batch_df, *_: batches.append(collect_values(batch_df, "id")),
        )

    replay(spark.range(90), F.col("id"), sandbox.path("feed"), start_query)
    assert batch_counts_at_start == [0, 1, 2]
    assert all(batches) and sum(batches, []) == list(range(90))
    assert spark.conf.getAll == original_conf
