"""Tests for staging readings as files and loading them into a table. The malformed lines are synthetic."""

from __future__ import annotations

import csv
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from airtally import schemas
from airtally.config import Selection
from airtally.plans import extract, layouts, load
from airtally.plans.extract import ExtractReport, ResumableExtract, extract_to_csv
from airtally.plans.load import (
    LoadError,
    LoadReport,
    bulk_load,
    load_with_inferred_schema,
)
from airtally.schemas import READING_COLUMNS
from airtally.session import overridden
from airtally.sources.csv_files import read_readings_csv, write_readings_csv
from airtally.sources.staging import read_staged, read_staged_by_name, stage_by_name
from tests.builders import (
    INF,
    NAN,
    at,
    make_api_entry,
    make_df,
    hourly,
    page,
    reading,
    responses,
    collect_rows,
    site,
    sites,
    staged,
    collect_values,
)
from tests.comparing import assert_same_table
from tests.faults import stopped_at


@pytest.fixture
def landed(spark):
    """API responses for five sensors: 1-4 have two hourly readings on page 1, 2 fails on page 2, and 5 has no data."""
    pages = [
        page(
            sensor_id,
            1,
            make_api_entry(at(0), sensor_id),
            make_api_entry(at(1), sensor_id),
        )
        for sensor_id in (1, 2, 3, 4)
    ]
    return responses(
        spark,
        *pages,
        page(1, 2),
        page(2, 2, status=500),
        page(2, 3, make_api_entry(at(9))),
        page(5, 1),
    )


@pytest.fixture
def register(spark):
    return sites(
        spark, site(1, 35.0, -120.0, 1, 1, 2, (3, "o3")), site(2, 50.0, -120.0, 4)
    )


def make_dir_with_files(path, **files):
    path.mkdir()
    for name, text in files.items():
        (path / f"{name}.csv").write_bytes(text.encode())
    return str(path)


def test_csv_round_trip_preserves_edge_case_values(spark, sandbox):
    rng = Random(6)
    texts = [
        "".join(rng.choices(' ,"\\\n\r\t#µμ³😀a', k=rng.randint(1, 6)))
        for _ in range(1500)
    ] + [None, "null"]
    values = [None, NAN, INF, -INF, -0.0, 0.1 + 0.2, 5e-324, 1.7e308]
    timestamps = [None, at(0.123456789), datetime(1500, 1, 1, tzinfo=UTC)]
    rows = [
        reading(
            rng.choice([None, -(2**63)]),
            rng.choice(timestamps),
            rng.choice(values),
            units=text,
            datetime_to_local=text,
        )
        for text in texts
    ]
    original_df = make_df(spark, schemas.READINGS, [*rows, {}])
    write_readings_csv(original_df, sandbox.path("csv"))
    assert_same_table(
        read_readings_csv(spark, sandbox.path("csv")).toArrow(), original_df.toArrow()
    )


def test_extract_stages_plain_csv_and_rerun_overwrites_it(
    spark, sandbox, register, landed, caplog
):
    csv_dir = sandbox.path("csv")
    ledger_table = sandbox.table("ledger")
    assert extract_to_csv(register, landed, csv_dir, ledger_table) == ExtractReport(
        4, 4, 9, {"complete": 1, "failed": 1}
    )
    assert "cut short" in caplog.text

    extract_to_csv(register, landed, csv_dir, ledger_table, Selection(pollutant="o3"))
    files = Path(csv_dir).glob("readings/extract_id=ex/*.csv")
    rows = [
        row
        for file in files
        for row in csv.DictReader(file.read_text("utf-8").splitlines())
    ]
    assert [(tuple(row), row["sensor_id"], row["units"]) for row in rows] == [
        (READING_COLUMNS, "3", "µg/m³")
    ] * 2
    assert collect_rows(
        spark.table(ledger_table).filter("status = 'SUCCESS'"), "rows_inserted"
    ) == [(2,), (4,)]


def test_extract_resumes_partial_batch_without_duplicates_and_is_idempotent(
    spark, sandbox, landed
):
    job = ResumableExtract(spark, sandbox.path("extract"))
    with stopped_at(DataFrameWriter, "parquet", call=4):
        job.run(landed, save_interval=1)
    assert collect_rows(job.readings(), "sensor_id") == [(1,), (1,)]

    assert job.run(landed, save_interval=9) == 1
    assert job.run(landed, save_interval=9) == 0
    assert collect_rows(job.readings(), *schemas.READING_KEY) == [
        (n, at(hour)) for n in (1, 2, 3, 4) for hour in (0, 1)
    ]

    new_responses_df = responses(
        spark, page(1, 1, make_api_entry(at(2)), extract_id="later"), first_id=100
    )
    assert job.run(landed.union(new_responses_df), save_interval=9) == 1
    assert job.readings().count() == 9


def test_resumed_extract_includes_retried_pages(spark, sandbox, landed):
    job = ResumableExtract(spark, sandbox.path("extract"))
    job.run(landed, save_interval=9)
    with_retries_df = landed.union(
        responses(
            spark,
            page(2, 2, make_api_entry(at(8))),
            page(1, 1, make_api_entry(at(7))),
            first_id=100,
        )
    )
    assert [job.run(with_retries_df, save_interval=1) for _ in range(2)] == [1, 0]

    uninterrupted_job = ResumableExtract(spark, sandbox.path("unbroken"))
    uninterrupted_job.run(with_retries_df, save_interval=9)
    assert collect_rows(job.readings()) == collect_rows(uninterrupted_job.readings())
    assert collect_values(
        job.readings().filter("sensor_id = 2"), "datetime_from_utc"
    ) == [at(0), at(1), at(8), at(9)]


def test_restaging_overwrites_only_the_matching_partition(spark, sandbox):
    staging_dir = sandbox.path("staging")
    request_params = [("a", "ca", at(0)), ("b", "nv", at(0)), ("c", "ca", at(1))]
    requests_df = make_df(
        spark,
        schemas.EXTRACT_REQUESTS,
        [(e, "air", r, "2024-01-01", None, t) for e, r, t in request_params],
    )
    stage_by_name(
        staged(
            spark, [reading(1, at(0), extract_id=extract_id) for extract_id in "aab"]
        ),
        requests_df,
        staging_dir,
    )
    other_files = list(Path(staging_dir).glob("extract_name=air_nv_*/*"))
    stage_by_name(
        staged(spark, [reading(1, at(0), extract_id="c")]), requests_df, staging_dir
    )

    assert other_files and all(file.exists() for file in other_files)
    assert collect_rows(
        read_staged_by_name(spark, staging_dir), "extract_name", "extract_id"
    ) == [
        ("air_ca_20240101_to_open", "c"),
        ("air_nv_20240101_to_open", "b"),
    ]
    assert read_staged(spark, staging_dir).count() == 2


def test_bulk_load_matches_columns_by_name_and_validates_before_overwrite(
    spark, sandbox, tmp_path
):
    table = load.replace_readings(
        hourly(spark, [reading(9, at(0))]), sandbox.table("readings")
    ).name
    csv_dir = make_dir_with_files(
        tmp_path / "good",
        windows='\ufeffsensor_id,units\r\n1," a,""b"" "\r\n\r\n1," a,""b"" "\r\n',
        reordered="units,extra,sensor_id\nppm,x,2\nppm,x,two\nppm,2\n,,3",
    )
    for _ in range(2):
        assert bulk_load(spark, csv_dir, table) == LoadReport(
            rows_loaded=4, bad_lines=2
        )
    bad_lines = [
        (Path(file_path).name, *rest)
        for file_path, *rest in collect_rows(
            spark.table(layouts.bad_lines_table_name(table))
        )
    ]
    assert bad_lines == [
        ("reordered.csv", 3, "ppm,x,two", "bad_type"),
        ("reordered.csv", 4, "ppm,2", "bad_shape"),
    ]

    with pytest.raises(LoadError, match="was not replaced"):
        bulk_load(
            spark,
            make_dir_with_files(tmp_path / "bad", headless="\n1,2\n"),
            table,
            max_bad_share=0.5,
        )
    with pytest.raises(LoadError, match="no files"):
        bulk_load(spark, make_dir_with_files(tmp_path / "empty"), table)
    assert collect_rows(spark.table(table), "sensor_id", "units") == [
        (1, ' a,"b" '),
        (1, ' a,"b" '),
        (2, "ppm"),
        (3, None),
    ]


def test_bulk_load_overwrites_table_even_if_most_lines_are_malformed(
    spark, sandbox, tmp_path
):
    table = load.replace_readings(
        hourly(spark, [reading(9, at(0))]), sandbox.table("readings")
    ).name
    assert bulk_load(
        spark,
        make_dir_with_files(tmp_path / "csv", mostly_bad="sensor_id\nx\ny\n1"),
        table,
    ) == LoadReport(1, 2)
    assert collect_values(spark.table(table), "sensor_id") == [1]


@pytest.mark.parametrize("split_bytes", ["300", "1g"])
def test_ingest_seq_follows_file_and_line_order_for_any_split_size(
    spark, sandbox, tmp_path, split_bytes
):
    ids_by_file = {"a b": range(5), "a!": range(5, 400), "a+": range(400, 420)}
    files = {
        name: "\n".join(["sensor_id", *map(str, sensor_ids)])
        for name, sensor_ids in ids_by_file.items()
    }
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        bulk_load(
            spark,
            make_dir_with_files(tmp_path / "csv", **files),
            sandbox.table("readings"),
        )
    loaded_rows = collect_rows(
        spark.table(sandbox.table("readings")), "ingest_seq", "sensor_id"
    )
    assert [sensor_id for _, sensor_id in loaded_rows] == list(range(420))


def test_line_numbers_are_preserved_across_file_splits(spark, sandbox, tmp_path):
    lines = [
        "sensor_id",
        *(f"bad {n}" if n % 500 == 0 else str(n) for n in range(2, 3001)),
    ]
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        report = bulk_load(
            spark,
            make_dir_with_files(tmp_path / "csv", long="\n".join(lines)),
            sandbox.table("readings"),
        )
    assert report == LoadReport(rows_loaded=2993, bad_lines=6)
    bad_lines_df = spark.table(layouts.bad_lines_table_name(sandbox.table("readings")))
    assert collect_rows(bad_lines_df, "line_no", "line") == [
        (n, f"bad {n}") for n in range(500, 3001, 500)
    ]


def test_schema_inference_keeps_local_timestamps_as_strings(spark, sandbox, tmp_path):
    table = sandbox.table("detected")
    csv_text = "id,max expected,seen_utc,seen_local\n1,2.5,2024-01-01T00:00:00Z,2023-12-31T16:00:00-08:00\n"
    assert (
        load_with_inferred_schema(
            spark, make_dir_with_files(tmp_path / "good", one=csv_text), table
        ).rows_loaded
        == 1
    )
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        load_with_inferred_schema(
            spark, make_dir_with_files(tmp_path / "cut", one=csv_text + "2,3\n"), table
        )

    assert [dtype for _, dtype in spark.table(table).dtypes] == [
        "bigint",
        "double",
        "timestamp",
        "string",
    ]
    assert collect_rows(spark.table(table)) == [
        (1, 2.5, at(0), "2023-12-31T16:00:00-08:00")
    ]


@pytest.mark.parametrize(
    ("module", "step"), [(extract, "write_readings_csv"), (load, "replace_readings")]
)
def test_backfill_fails_on_row_count_mismatch(
    spark, sandbox, register, landed, monkeypatch, module, step
):
    original_step = getattr(module, step)
    monkeypatch.setattr(
        module,
        step,
        lambda df, *args, **kwargs: original_step(
            df.filter("value = 1"), *args, **kwargs
        ),
    )
    with pytest.raises(LoadError, match="4 .* but 2"):
        load.backfill(
            register,
            landed,
            sandbox.path("csv"),
            sandbox.table("readings"),
            sandbox.table("ledger"),
        )
    assert collect_rows(
        spark.table(sandbox.table("ledger")).filter("status = 'FAILED'"), "job_name"
    ) == [("backfill_load",)]


def test_empty_backfill_overwrites_populated_table_only_with_allow_empty(
    spark, sandbox, register, landed
):
    table = load.replace_readings(
        hourly(spark, [reading(9, at(0))]), sandbox.table("readings")
    )
    mistyped_selection = Selection(pollutant="pm2.5")
    backfill_args = (
        register,
        landed,
        sandbox.path("csv"),
        table.name,
        sandbox.table("ledger"),
        mistyped_selection,
    )
    with pytest.raises(LoadError, match="no rows"):
        load.backfill(*backfill_args)
    assert collect_values(table.read(), "sensor_id") == [9]
    assert "FAILED" in collect_values(spark.table(sandbox.table("ledger")), "status")

    load.backfill(*backfill_args, allow_empty=True)
    assert table.read().isEmpty()
