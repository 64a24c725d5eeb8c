"""End-to-end CLI tests, from ingestion to reporting, using a fake remote API."""

from __future__ import annotations

import shlex

import pytest

from airtally import schemas
from airtally.cli import main, options
from airtally.plans.load import replace_readings
from tests.builders import (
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
from tests.fake_service import FakeService

SERVICE_ARGS = "--base-url https://air.example --pause 0 --responses db.pages"
RECORDS = {
    "countries": [{"id": 1, "code": "US"}],
    "locations": [site(1, 35.0, -120.0, 10, (11, "o3")), site(2, 50.0, -120.0, 20)],
    "sensors/10/hours": [make_api_entry(at(hour), 40) for hour in range(3)],
}


@pytest.fixture
def run(spark, sandbox, capsys, monkeypatch):
    """Return a function that runs a CLI command and returns its stdout. ``db.`` and ``dir/`` resolve to the sandbox."""
    monkeypatch.setattr("airtally.cli.build_session", lambda *_: spark)
    monkeypatch.setattr(options, "HttpTransport", lambda _: FakeService(RECORDS))

    def run_command(command):
        main(
            shlex.split(
                command.replace("db.", sandbox.table("")).replace(
                    " dir/", f" {sandbox.path('')}"
                )
            )
        )
        return capsys.readouterr().out

    return run_command


def test_fetch_load_and_verify_commands(spark, sandbox, run):
    source_args = "--sites db.sites --responses db.pages"
    run(f"fetch-catalog {SERVICE_ARGS} --extract-id first")
    run(f"fetch-sites {SERVICE_ARGS} --extract-id first")
    assert "'inserted': 2" in run("merge-sites --responses db.pages --table db.sites")
    assert "Site 1" in run(
        "discover --responses db.pages --table db.sensors --box=30,40,-125,-115"
    )
    run(
        f"fetch-readings {SERVICE_ARGS} --extract-id first --sensors db.sensors --start 2024-01-01"
    )

    assert "rows_staged=3" in run(
        f"extract-csv {source_args} --folder dir/csv --ledger db.jobs"
    )
    assert "rows_loaded=3" in run("load-csv --folder dir/csv --table db.readings")
    assert "rows_loaded=3" in run(
        "load-csv --folder dir/csv --table db.detected --detect-types"
    )
    run(
        f"--output dir/top backfill {source_args} --folder dir/csv --table db.readings --ledger db.jobs"
    )
    assert collect_rows(spark.read.parquet(sandbox.path("top"))) == [(1, 10, 3, 3)]

    time_range_args = "--start 2024-01-01 --end 2024-01-01T04:00"
    assert "75.0" in run(f"coverage --readings db.readings {time_range_args}")
    assert "75.0" in run(f"landed-coverage {source_args} {time_range_args}")
    assert "rows_inserted=0" in run(
        f"pull {SERVICE_ARGS} --sensors db.sensors --table db.readings --ledger db.jobs"
    )
    assert run("jobs --ledger db.jobs").count("SUCCESS") == 4
    assert run("preview --readings db.readings").count("pm25") == 3
    assert "count_records" in run("top-sensors --table db.detected")
    assert "timestamp" in run("describe --table db.detected")

    target_args = "--folder dir/named --table db.pushed --ledger db.jobs"
    assert "rows_inserted=0" in run(
        f"extract-and-push {source_args} {target_args} --max-site-age 7"
    )
    assert "rows_inserted=3" in run(f"extract-and-push {source_args} {target_args}")
    assert "duplicates_skipped=3" in run(f"push-csv {target_args}")
    assert (
        run(
            "site-hours --readings db.pushed --sites db.sites --table db.wide --pollutants pm25"
        ).count("40.0")
        == 3
    )
    assert "FAILED" not in run(
        "close-fetches --responses db.pages --ledger db.jobs --warnings db.lost"
    )


def test_staging_maintenance_and_report_commands(spark, sandbox, run):
    staged(spark, [reading(10, at(0), 1.0), reading(10, at(0), 50.0)]).write.parquet(
        sandbox.path("typed")
    )
    requests_df = make_df(
        spark, schemas.EXTRACT_REQUESTS, [("ex", "air", "ca", None, None, at(0))]
    )
    requests_df.write.parquet(sandbox.path("asked"))
    make_df(
        spark, schemas.REGION_BOXES, [("ca", 30.0, 40.0, -125.0, -115.0)]
    ).write.parquet(sandbox.path("boxes"))
    sites(spark, *RECORDS["locations"]).write.parquet(sandbox.path("sites"))
    target_args = "--folder dir/staging --table db.readings"
    region_args = "--sites dir/sites --boxes dir/boxes"

    run("stage --staged dir/typed --requests dir/asked --folder dir/staging")
    assert "SUCCESS" in run(
        f"load-backlog --requests dir/asked {target_args} --ledger db.jobs"
    )
    assert "duplicates_skipped=2" in run(f"push-staged {target_args} --ledger db.jobs")
    assert "'updated': 1" in run(f"merge-revisions {target_args}")
    assert "rows_kept=1" in run("compact --table db.readings")
    assert "'low_coverage': 1" in run(
        "clean --readings db.readings --table db.clean --min-coverage 101"
    )
    assert "50.0" in run("summarise --readings db.readings --table db.daily")
    assert "50.0" in run(
        "summarise --readings db.readings --table db.daily --folder dir/staging"
    )
    assert "2024-01" in run(
        f"region-report --readings db.readings {region_args} --table db.regions"
    )
    run(
        f"stream-alerts --inbox dir/staging --checkpoint dir/alerts --table db.alerts {region_args} --state-partitions 1"
    )
    assert collect_values(spark.table(sandbox.table("alerts")), "max_value") == [50]

    run("truncate --table db.readings")
    assert spark.table(sandbox.table("readings")).isEmpty()
    run("drop --table db.readings")
    assert not spark.catalog.tableExists(sandbox.table("readings"))


def test_refetches_and_backfills_gap(spark, sandbox, run):
    replace_readings(
        hourly(spark, [reading(10, at(0)), reading(10, at(2))]),
        sandbox.table("readings"),
    )
    run(f"fetch-gaps {SERVICE_ARGS} --extract-id holes --readings db.readings")
    assert "1 batches" in run(
        "extract-batches --responses db.pages --folder dir/saved --save-interval 5"
    )
    run("push-staged --folder dir/saved/readings --table db.readings --ledger db.jobs")

    assert set(collect_values(spark.table(sandbox.table("pages")), "extract_id")) == {
        "holes/2024-01-01T01:00:00Z"
    }
    stored_rows = collect_rows(
        spark.table(sandbox.table("readings")), "datetime_from_utc", "value"
    )
    assert stored_rows == [(at(0), 1), (at(1), 40), (at(2), 1)]


def test_chained_streaming_commands(spark, sandbox, run):
    responses(spark, page(10, 1, *RECORDS["sensors/10/hours"])).write.parquet(
        sandbox.path("landed")
    )
    run(
        "stream-pages --inbox dir/landed --checkpoint dir/one --folder dir/staging --table db.taken"
    )
    run(
        "stream-staged --inbox dir/staging --checkpoint dir/two --table db.readings --ledger db.jobs"
    )
    run(
        "stream-report latest-readings --inbox dir/staging --checkpoint dir/three --table db.latest"
    )
    assert collect_values(
        spark.table(sandbox.table("readings")), "datetime_from_utc"
    ) == [at(0), at(1), at(2)]
    assert collect_values(
        spark.table(sandbox.table("latest")), "datetime_from_utc"
    ) == [at(2)]

    push_output = run(
        "push-latest --sensors dir/landed --responses dir/landed --table db.readings --ledger db.jobs"
    )
    assert "rows_inserted=0" in push_output


def test_runs_query_by_name(run, sample_dir):
    assert "only showing top 2 rows" in run(
        f"--rows 2 query sensor_coverage --data-dir {sample_dir}"
    )


@pytest.mark.parametrize(
    "line",
    [
        "query unknown --data-dir x",
        "discover --responses a --table b --box 2,1,0,1",
        "--conf x jobs --ledger a",
    ],
)
def test_rejects_invalid_options(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)
