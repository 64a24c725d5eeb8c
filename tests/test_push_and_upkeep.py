"""Tests for table loads and maintenance jobs: idempotency, failure recovery and reported counts."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from airtally import schemas
from airtally.config import TimeRange
from airtally.operators.runs import get_current_run_state
from airtally.operators.summaries import daily_summary
from airtally.plans import layouts, maintain, push, reports
from airtally.plans.extract import NamedExtract
from airtally.plans.load import replace_readings, with_loaded_by
from airtally.plans.maintain import CompactionReport
from airtally.plans.push import PushReport
from airtally.sources.tables import Table
from tests.builders import (
    NAN,
    at,
    make_api_entry,
    list_table_files,
    get_parent_dirs,
    make_df,
    hourly,
    page,
    reading,
    responses,
    collect_rows,
    site,
    sites,
    staged,
    make_ticking_clock,
)
from tests.faults import stopped_at

YEARS_AGO = at(days=-2000)


@pytest.fixture
def table(spark, sandbox):
    """A readings table where sensor 1 has two rows for hour 0 and one for hour 1."""
    stored_rows = [
        reading(1, at(0), 10.0),
        reading(1, at(0), 11.0),
        reading(1, at(1), 12.0),
    ]
    return replace_readings(hourly(spark, stored_rows), sandbox.table("readings")).name


@pytest.fixture
def batch(spark):
    """A staged batch with a revision, two versions of a late-arriving hour, a new sensor and a null key."""
    rows = [
        (1, at(1), 20.0),
        (1, YEARS_AGO, 21.0),
        (1, YEARS_AGO, 22.0),
        (2, at(1), 23.0),
        (None, at(1), 24.0),
    ]
    return staged(spark, [reading(*row) for row in rows])


def collect_stored_values(spark, table):
    return [value for (value,) in collect_rows(spark.table(table), "value")]


def test_push_staged_inserts_each_new_key_once(spark, sandbox, table, batch):
    batch.union(batch).write.parquet(sandbox.path("staging"))
    args = (
        spark,
        sandbox.path("staging"),
        table,
        sandbox.table("ledger"),
        make_ticking_clock(),
    )
    assert push.push_staged(*args) == PushReport(
        rows_inserted=2, duplicates_skipped=6, null_keys=2
    )
    assert push.push_staged(*args) == PushReport(
        rows_inserted=0, duplicates_skipped=8, null_keys=2
    )

    assert collect_stored_values(spark, table) == [10, 11, 12, 21, 23]
    assert collect_stored_values(spark, layouts.rejects_table_name(table)) == [24]
    runs_df = get_current_run_state(spark.table(sandbox.table("ledger")))
    assert collect_rows(
        runs_df, "status", "rows_inserted", "source_start_time", "source_end_time"
    ) == [
        ("SUCCESS", 0, None, None),
        ("SUCCESS", 2, YEARS_AGO, at(2)),
    ]


def test_push_staged_preserves_values_without_ingest_seq(spark, sandbox):
    make_df(spark, schemas.READINGS, [reading(1, at(0), 7.0)] * 2).write.parquet(
        sandbox.path("staging")
    )
    push.push_staged(
        spark,
        sandbox.path("staging"),
        sandbox.table("readings"),
        sandbox.table("ledger"),
    )
    assert collect_rows(
        daily_summary(spark.table(sandbox.table("readings"))),
        "n_readings",
        "mean_value",
    ) == [(1, 7)]
    assert collect_stored_values(spark, sandbox.table("readings")) == [7]


def test_push_staged_retry_after_append_adds_no_duplicates(
    spark, sandbox, table, batch
):
    batch.write.parquet(sandbox.path("staging"))
    args = (
        spark,
        sandbox.path("staging"),
        table,
        sandbox.table("ledger"),
        make_ticking_clock(),
    )
    with stopped_at(Table, "append_new", after=True):
        push.push_staged(*args)
    push.push_staged(*args)

    assert collect_stored_values(spark, table) == [10, 11, 12, 21, 23]
    runs = collect_rows(
        get_current_run_state(spark.table(sandbox.table("ledger"))),
        "status",
        "error_message",
    )
    assert runs == [("FAILED", "RuntimeError: stopped by the test"), ("SUCCESS", None)]


def test_push_latest_creates_missing_tables_and_is_idempotent(spark, sandbox):
    sensors_df = make_df(spark, schemas.SENSOR_LIST, [(1, None), (1, None)])
    sensor_page = page(
        1,
        1,
        make_api_entry(at(0), 1),
        make_api_entry(at(0), 2),
        make_api_entry(at(1), 3),
    )
    responses_df = responses(spark, sensor_page, page(2, 1, make_api_entry(at(0), 4)))
    args = (
        sensors_df,
        responses_df,
        sandbox.table("readings"),
        sandbox.table("ledger"),
        make_ticking_clock(),
    )
    assert [push.push_latest(*args).rows_inserted for _ in range(2)] == [2, 0]
    assert collect_stored_values(spark, sandbox.table("readings")) == [1, 3]


def test_push_latest_supports_existing_unpartitioned_table(spark, sandbox):
    table = sandbox.table("readings")
    sensors_df = make_df(spark, schemas.SENSOR_LIST, [(1, None)])
    with_loaded_by(hourly(spark, [reading(1, at(1), 10.0)])).write.saveAsTable(table)
    responses_df = responses(
        spark, page(1, 1, *(make_api_entry(at(hour), hour) for hour in range(3)))
    )
    push.push_latest(sensors_df, responses_df, table, sandbox.table("ledger"))
    assert collect_stored_values(spark, table) == [2, 10]


def test_load_backlog_resumes_from_failed_run(spark, sandbox, table):
    request_rows = [
        {"extract_id": name, "requested_at": at(hour)}
        for hour, name in enumerate("abc")
    ]
    requests_df = make_df(spark, schemas.EXTRACT_REQUESTS, request_rows)
    extract_rows = [("b", 2, 30.0), ("a", 2, 31.0), ("b", 3, 32.0), ("c", 3, 33.0)]
    staged_df = staged(
        spark,
        [
            reading(1, at(hour), value, extract_id=name)
            for name, hour, value in extract_rows
        ],
    )
    args = (
        requests_df,
        staged_df,
        table,
        sandbox.table("ledger"),
        make_ticking_clock(),
    )
    with stopped_at(Table, "append_new", call=2, after=True):
        push.load_backlog(*args, runs_per_pass=1)
    completed_runs_df = push.load_backlog(*args)

    assert collect_rows(completed_runs_df, "extract_id", "rows_inserted") == [
        ("a", 1),
        ("b", 1),
        ("c", 0),
    ]
    assert collect_stored_values(spark, table) == [10, 11, 12, 31, 32]
    history = collect_rows(
        spark.table(sandbox.table("ledger")).filter("end_time is not null"),
        "job_name",
        "status",
    )
    assert [(name[-1], status) for name, status in history] == [
        ("a", "SUCCESS"),
        ("b", "FAILED"),
        ("b", "SUCCESS"),
        ("c", "SUCCESS"),
    ]


def test_bad_extract_fails_only_its_own_run(spark, sandbox, table):
    request_rows = [
        {"extract_id": name, "requested_at": at(hour)}
        for hour, name in enumerate("abc")
    ]
    extract_rows = [
        reading(2, at(hour), 30.0 + hour, extract_id=name)
        for hour, name in enumerate("abc")
    ]
    staged(spark, extract_rows).write.parquet(sandbox.path("staging"))
    failing_value = F.when(
        F.col("extract_id") == "b", F.raise_error("unreadable")
    ).otherwise(F.col("value"))
    staged_df = spark.read.parquet(sandbox.path("staging")).withColumn(
        "value", failing_value
    )
    with pytest.raises(Exception, match="unreadable"):
        push.load_backlog(
            make_df(spark, schemas.EXTRACT_REQUESTS, request_rows),
            staged_df,
            table,
            sandbox.table("ledger"),
        )

    runs = collect_rows(
        get_current_run_state(spark.table(sandbox.table("ledger"))),
        "start_time",
        "status",
        "n_entries",
    )
    assert runs == [(at(0), "SUCCESS", 2), (at(1), "FAILED", 2), (at(2), "SUCCESS", 2)]
    assert collect_stored_values(spark, table) == [10, 11, 12, 30, 32]


def test_push_csv_retry_adds_no_duplicate_rows_or_rejects(
    spark, sandbox, table, tmp_path
):
    # The malformed lines are synthetic test data.
    stored_hour = "2024-01-01T00:00:00Z"
    new_hour = "2024-01-01T05:00:00Z"
    (tmp_path / "b.csv").write_text(
        f"sensor_id,value,datetime_from_utc\n1,21,{new_hour}\n1,22,{stored_hour}\n\n1,x,\n"
    )
    (tmp_path / "a.csv").write_text(
        f"datetime_from_utc,sensor_id,value\n,1,19\n{new_hour},1,20\ncut\n"
    )
    args = (spark, str(tmp_path), table, sandbox.table("ledger"), make_ticking_clock())
    with stopped_at(Table, "append_new"):
        push.push_csv(*args)
    assert push.push_csv(*args) == PushReport(
        rows_inserted=1, duplicates_skipped=2, null_keys=1, bad_lines=2
    )
    assert push.push_csv(*args).rows_inserted == 0

    assert collect_stored_values(spark, table) == [10, 11, 12, 20]
    rejected_lines = collect_rows(
        spark.table(layouts.bad_lines_table_name(table)), "line", "outcome"
    )
    assert rejected_lines == [
        (",1,19", "null_key"),
        ("1,x,", "bad_type"),
        ("cut", "bad_shape"),
    ]


def test_extract_and_push_loads_active_sites_once_and_preserves_other_extracts(
    spark, sandbox, table
):
    last_reported = {1: "2025-07-30T00:00:00Z", 2: "2025-07-20T00:00:00Z"}
    sites_df = sites(
        spark,
        *(
            site(n, 35.0, -120.0, n, datetime_last={"utc": utc})
            for n, utc in last_reported.items()
        ),
    )
    first_page = page(
        1,
        1,
        make_api_entry(at(1), 20),
        make_api_entry(at(2), 21),
        make_api_entry(at(2), 22),
        make_api_entry(at(99), 23),
        extract_id="z",
    )
    responses_df = responses(
        spark,
        first_page,
        page(1, 1, make_api_entry(at(2), 24)),
        page(2, 1, make_api_entry(at(2), 25)),
    )
    extract = NamedExtract(
        sandbox.path("staging"), "air", "c/a", TimeRange(at(0), at(days=1))
    )
    other_extract = replace(extract, time_range=TimeRange(at(0)))
    other_extract.stage(sites_df, responses_df)
    other_files = set(Path(other_extract.folder).rglob("*"))

    args = (sites_df, responses_df, extract, table, sandbox.table("ledger"))
    clock = make_ticking_clock()
    assert push.extract_and_push(*args, clock=clock) == PushReport(1, 3, 0)
    assert push.extract_and_push(*args, clock=clock) == PushReport(0, 4, 0)
    assert (extract.name, other_extract.name) == (
        "air_c/a_20240101_to_20240102",
        "air_c/a_20240101_to_open",
    )
    assert (
        collect_stored_values(spark, table) == [10, 11, 12, 21]
        and set(Path(other_extract.folder).rglob("*")) == other_files
    )


def test_watermarks_track_writes_and_rescan_only_changed_partitions(
    spark, sandbox, many_buckets
):
    stored_rows = [reading(1, YEARS_AGO), reading(1, at(0)), reading(2, at(3))]
    readings_table = replace_readings(
        hourly(spark, stored_rows), sandbox.table("readings")
    )

    def collect_watermarks():
        return collect_rows(
            push.get_sensor_watermarks(readings_table)
            .groupBy("sensor_id")
            .agg(F.max("datetime_to_utc"))
        )

    assert collect_watermarks() == [(1, at(1)), (2, at(4))]
    # Corrupt a file to verify that its partition is not rescanned.
    next(
        Path(sandbox.path("tables/readings")).glob("utc_month=2018-*/*/*.parquet")
    ).write_text("spoilt")
    readings_table.append(
        hourly(spark, [reading(1, at(7))]).withColumn("loaded_by", F.lit("by hand"))
    )
    assert collect_watermarks() == [(1, at(8)), (2, at(4))]
    replace_readings(hourly(spark, [reading(1, at(days=-40))]), readings_table.name)
    assert collect_watermarks() == [(1, at(1, days=-40))]


def test_merge_revisions_writes_only_changed_partition_once(
    spark, sandbox, many_buckets, monkeypatch
):
    stored_rows = [
        reading(sensor_id, at(days=day)) for sensor_id in range(1, 5) for day in (0, 40)
    ]
    table = replace_readings(hourly(spark, stored_rows), sandbox.table("readings")).name
    files_before = list_table_files(spark, table)
    original_finish_rewrite = Table._finish_rewrite
    written_files = []

    def spy_finish_rewrite(self, path, **kwargs):
        written_files.extend(
            file.name for file in Path(path.removeprefix("file:")).rglob("*.parquet")
        )
        original_finish_rewrite(self, path, **kwargs)

    monkeypatch.setattr(Table, "_finish_rewrite", spy_finish_rewrite)
    assert maintain.merge_revisions(staged(spark, [reading(1, at(0), 2.0)]), table) == {
        "updated": 1
    }
    files_after = list_table_files(spark, table)
    assert (
        len(get_parent_dirs(files_before)) > 2
        and len(get_parent_dirs(files_before ^ files_after)) == 1
    )
    assert [Path(file).name for file in files_after - files_before] == written_files


def test_in_place_compaction_keeps_first_arrivals(spark, sandbox):
    stored_rows = [
        reading(1, at(0), None),
        reading(1, at(0), 2.0),
        reading(1, None, 3.0),
        reading(2, at(0), 4.0),
    ]
    table = replace_readings(hourly(spark, stored_rows), sandbox.table("readings"))
    assert maintain.compact(spark, table.name) == CompactionReport(
        rows_kept=2, repeats_removed=1, null_keys=1
    )
    assert maintain.compact(spark, table.name) == CompactionReport(
        rows_kept=2, repeats_removed=0, null_keys=0
    )

    assert (collect_stored_values(spark, table.name), table.partitions()) == (
        [None, 4],
        ["2024-01"],
    )
    assert collect_stored_values(spark, layouts.rejects_table_name(table.name)) == [3]


def test_compaction_can_be_limited_to_selected_months(spark, sandbox):
    stored_rows = [
        reading(1, at(days=day), float(day + version))
        for day in (0, 40)
        for version in (0, 1)
    ]
    table = replace_readings(hourly(spark, stored_rows), sandbox.table("readings")).name
    assert maintain.compact(spark, table, ["2024-02"]) == CompactionReport(
        rows_kept=1, repeats_removed=1, null_keys=0
    )
    assert collect_stored_values(spark, table) == [0, 1, 40]


def test_merge_revisions_is_idempotent_after_failure(spark, table, batch):
    with stopped_at(Table, "upsert"):
        maintain.merge_revisions(batch, table)
    assert collect_stored_values(spark, table) == [10, 11, 12]

    assert maintain.merge_revisions(batch, table) == {"updated": 1, "inserted": 2}
    assert maintain.merge_revisions(batch, table) == {}
    assert collect_stored_values(spark, table) == [10, 11, 20, 22, 23]
    assert collect_stored_values(spark, layouts.rejects_table_name(table)) == [24]


def test_merge_site_listing_fully_replaces_matched_sites_and_keeps_others(
    spark, sandbox
):
    def make_listing_df(*site_records):
        return responses(spark, page(None, 1, *site_records, endpoint="locations"))

    sites_table = sandbox.table("sites")
    assert maintain.merge_site_listing(
        make_listing_df(site(1, 1.0, 1.0, 10), site(2, 2.0, 2.0)), sites_table
    ) == {"inserted": 2}
    for _ in range(2):
        assert maintain.merge_site_listing(
            make_listing_df(site(1, 5.0, 5.0), {"id": 1}), sites_table
        ) == {"replaced": 1}
    assert collect_rows(spark.table(sites_table), "id", "coordinates.latitude") == [
        (1, None),
        (2, 2.0),
    ]


def test_clean_counts_rejects_by_first_failed_rule(spark, sandbox):
    rows = [
        reading(None, at(0), -1.0),
        reading(1, at(0), NAN),
        reading(1, at(0), -1.0, coverage_pct=1.0),
    ]
    rows += [
        reading(1, at(0), 5.0, coverage_pct=49.9),
        reading(1, at(0), 0.0, coverage_pct=50.0),
    ]
    for _ in range(2):
        reject_counts = maintain.clean(
            hourly(spark, rows), sandbox.table("clean"), min_coverage=50
        )
    assert spark.table(layouts.rejects_table_name(sandbox.table("clean"))).count() == 4
    assert reject_counts == {
        "null_key": 1,
        "null_value": 1,
        "negative_value": 1,
        "low_coverage": 1,
    }
    assert collect_rows(
        spark.table(sandbox.table("clean")), *schemas.READING_COLUMNS
    ) == [tuple(rows[-1].values())]


def test_in_place_clean_preserves_rejects_on_rerun(spark, table):
    assert maintain.clean(spark.table(table), table, min_coverage=101) == {
        "low_coverage": 3
    }
    assert maintain.clean(spark.table(table), table, min_coverage=101) == {}
    assert (
        collect_stored_values(spark, table),
        collect_stored_values(spark, layouts.rejects_table_name(table)),
    ) == ([], [10, 11, 12])


def test_incremental_refresh_requires_push_and_matches_rebuild_in_any_order(
    spark, sandbox, table, batch
):
    summary_table = sandbox.table("summary")
    second_batch = staged(spark, [reading(2, at(2), 25.0)], first_seq=2000)
    reports.build_daily_summary(spark.table(table), summary_table)
    with pytest.raises(ValueError, match="push the staged readings"):
        reports.refresh_daily_summary(table, batch, summary_table)

    batch.union(second_batch).write.parquet(sandbox.path("staging"))
    push.push_staged(spark, sandbox.path("staging"), table, sandbox.table("ledger"))
    for pushed_batch in (second_batch, batch, second_batch):
        refreshed_df = reports.refresh_daily_summary(table, pushed_batch, summary_table)
    rebuilt_df = daily_summary(spark.table(table))
    assert collect_rows(refreshed_df, *rebuilt_df.columns) == collect_rows(rebuilt_df)
    assert collect_rows(refreshed_df, "mean_value", "refreshed") == [
        (11, False),
        (21, True),
        (24, True),
    ]
