"""Tests for catalog tables, the job ledger and the shared scratch directory."""

from __future__ import annotations

import os
from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airtally import schemas
from airtally.operators.arrivals import union_by_name
from airtally.operators.runs import get_recent_runs
from airtally.plans.ledger import Ledger, MissingRequiredValue
from airtally.plans.load import replace_readings
from airtally.scratch import Scratch, get_checkpoint_dir
from airtally.session import jointly_overridden
from airtally.sources import tables
from airtally.sources.datasets import load
from airtally.sources.partitions import Period
from airtally.sources.tables import Layout, Table, drop_table, truncate_table
from tests.builders import (
    at,
    make_df,
    hourly,
    reading,
    collect_rows,
    make_ticking_clock,
    collect_values,
)
from tests.faults import stopped_at

NOTES_SPEC = Layout(
    "id bigint, time timestamp, note string", ("id", "time"), (Period("month", "time"),)
)
JANUARY = at(days=30, hours=23)
FEBRUARY = at(days=31)


def notes(spark, *rows):
    return make_df(spark, NOTES_SPEC.columns, rows)


@pytest.fixture
def table(spark, sandbox):
    table = Table(spark, sandbox.table("notes"), NOTES_SPEC).ensure()
    table.append(
        notes(spark, (1, JANUARY, "a"), (1, FEBRUARY, "b"), (2, FEBRUARY, "c")).select(
            "note", "time", "id"
        )
    )
    return table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = set(collect_rows(table.read(), "utc_month", "_metadata.file_path"))
    table.upsert(notes(spark, (1, FEBRUARY, "changed"), (3, FEBRUARY, "new")))

    assert collect_rows(table.read(), "id", "note") == [
        (1, "a"),
        (1, "changed"),
        (2, "c"),
        (3, "new"),
    ]
    unchanged_files = files_before.intersection(
        collect_rows(table.read(), "utc_month", "_metadata.file_path")
    )
    assert [month for month, _ in unchanged_files] == ["2024-01"]


def test_rewrite_recovers_from_failure_after_partition_is_deleted(spark, table):
    with stopped_at(Table, "_finish_rewrite"):
        table.upsert(notes(spark, (1, FEBRUARY, "changed")))
    spark.sql(f"TRUNCATE TABLE {table.name} PARTITION (utc_month = '2024-02')")

    assert collect_rows(table.ensure().read(), "id", "note") == [
        (1, "a"),
        (1, "changed"),
        (2, "c"),
    ]


@pytest.mark.parametrize("n_moved", [0, 1, 2])
def test_rewrite_recovers_from_failure_while_moving_partitions(
    spark, table, monkeypatch, n_moved
):
    original_move = tables.move
    with monkeypatch.context() as patch:
        patch.setattr(
            tables,
            "move",
            lambda spark, names, *dirs: original_move(
                spark, list(names)[:n_moved], *dirs
            ),
        )
        with stopped_at(tables, "move", after=True):
            table.upsert(notes(spark, (1, JANUARY, "x"), (1, FEBRUARY, "y")))
    assert collect_rows(table.ensure().read(), "id", "note") == [
        (1, "x"),
        (1, "y"),
        (2, "c"),
    ]


def test_upsert_supports_external_tables(spark, sandbox):
    ddl_clauses = (
        f"PARTITIONED BY (utc_month string) LOCATION '{sandbox.path('elsewhere')}'"
    )
    spark.sql(
        f"CREATE TABLE {sandbox.table('notes')} ({NOTES_SPEC.columns}) USING parquet {ddl_clauses}"
    )
    table = Table(spark, sandbox.table("notes"), NOTES_SPEC).ensure()
    table.append(notes(spark, (1, JANUARY, "a"), (1, FEBRUARY, "b")))
    table.upsert(notes(spark, (1, FEBRUARY, "changed")))
    assert collect_values(table.read(), "note") == ["a", "changed"]


def test_replace_drops_partitions_absent_from_new_data(spark, table):
    table.replace(notes(spark, (5, None, "x")))
    assert collect_rows(table.read(), "id", "utc_month") == [(5, "undated")]


def test_failed_replace_preserves_existing_rows(spark, table):
    failing_df = (
        notes(spark, (1, JANUARY, "x"))
        .repartition(1)
        .withColumn("note", F.raise_error("bad row"))
    )
    with pytest.raises(Exception, match="bad row"):
        table.replace(failing_df)
    assert collect_values(table.read(), "note") == ["a", "b", "c"]


def test_existing_unpartitioned_table_stays_unpartitioned(spark, sandbox):
    Table(spark, sandbox.table("notes"), Layout(NOTES_SPEC.columns)).ensure().append(
        notes(spark, (1, JANUARY, "a"))
    )
    table = Table(spark, sandbox.table("notes"), NOTES_SPEC).ensure()
    table.upsert(notes(spark, (1, FEBRUARY, "b")))
    assert (collect_rows(table.read()), table.partitions()) == (
        [(1, JANUARY, "a"), (1, FEBRUARY, "b")],
        [],
    )


def test_loads_dataset_from_database_directory(spark, sandbox):
    readings_df = hourly(spark, [reading(1, JANUARY), reading(1, FEBRUARY)])
    replace_readings(readings_df, sandbox.table("hourly"))
    assert collect_rows(load(spark, sandbox.path("tables"), "hourly")) == collect_rows(
        readings_df
    )


def test_truncate_preserves_schema_and_drop_is_idempotent(spark, table):
    schema = table.read().schema
    with stopped_at(Table, "_finish_rewrite"):
        table.upsert(notes(spark, (1, FEBRUARY, "never to come back")))
    truncate_table(spark, table.name)
    assert (table.ensure().read().count(), table.read().schema) == (0, schema)

    drop_table(spark, table.name)
    drop_table(spark, table.name)
    assert not spark.catalog.tableExists(table.name)


def test_ensure_creates_database_for_fully_qualified_table_name(spark):
    Table(spark, "spark_catalog.made_on_demand.notes", NOTES_SPEC).ensure()
    assert spark.catalog.tableExists("made_on_demand.notes")


def test_union_by_name_adds_no_rows_for_inputs_without_rows_or_columns(spark):
    union_df = union_by_name(
        spark.range(3).select(),
        notes(spark),
        notes(spark, (1, JANUARY, "a")).select("note", "id"),
    )
    assert collect_rows(union_df) == [(1, None, "a")]


def test_ledger_tracks_run_status_and_lists_newest_first(spark, sandbox):
    ledger = Ledger(spark, sandbox.table("ledger"), make_ticking_clock())
    with ledger.track("load", notes="first") as run:
        open_runs = collect_rows(ledger.table.read(), "job_id", "status", "end_time")
        assert open_runs == [("job_20250802_000000", "RUNNING", None)]
        run.record(hourly(spark, [reading(1, at(0)), reading(1, at(5))]))
    with pytest.raises(KeyError), ledger.track("load"):
        raise KeyError("lost")

    recent_runs_df = get_recent_runs(ledger.table.read())
    assert [row.job_id for row in recent_runs_df.collect()] == [
        "job_20250802_000002",
        "job_20250802_000000",
    ]
    assert collect_rows(
        recent_runs_df,
        "status",
        "error_message",
        "rows_inserted",
        "source_start_time",
        "source_end_time",
    ) == [
        ("FAILED", "KeyError: 'lost'", None, None, None),
        ("SUCCESS", None, 2, at(0), at(6)),
    ]


@pytest.mark.parametrize("required", schemas.LEDGER_REQUIRED_COLUMNS)
def test_ledger_rejects_entire_batch_when_required_column_is_null(
    spark, sandbox, required
):
    ledger = Ledger(spark, sandbox.table("ledger"))
    valid_row = {
        "job_id": "job",
        "job_name": "load",
        "start_time": at(0),
        "status": "RUNNING",
    }
    with pytest.raises(MissingRequiredValue, match=required):
        ledger.append(
            make_df(
                spark, schemas.JOB_LEDGER, [valid_row, valid_row | {required: None}]
            )
        )
    assert ledger.table.read().isEmpty()


def test_scratch_dir_is_under_checkpoint_dir_and_retained_only_on_error(spark):
    with Scratch(spark) as scratch:
        success_path = scratch.write(spark.range(1))
    with pytest.raises(KeyError), Scratch(spark) as scratch:
        failure_path = scratch.write(spark.range(1))
        raise KeyError

    assert failure_path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert (os.path.exists(success_path), os.path.exists(failure_path)) == (False, True)


def test_shared_conf_override_persists_until_last_context_exits(spark):
    with ExitStack() as first, ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(
                jointly_overridden(spark, {"spark.airtally.example": "on"})
            )
        first.close()
        assert spark.conf.get("spark.airtally.example") == "on"
    assert spark.conf.get("spark.airtally.example", None) is None


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
