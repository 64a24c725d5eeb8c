"""CLI subcommands. Each passes its options to one job and returns the result to display."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airtally.cli import options as opt
from airtally.cli.options import (
    option,
    positive,
    read,
    required,
    selection_from_args,
    service_from_args,
    time_range_from_args,
)
from airtally.config import POLLUTANTS
from airtally.operators import counts
from airtally.operators.coverage import regional_coverage, sensor_coverage
from airtally.operators.extracts import plan_fetches
from airtally.operators.quality import MIN_COVERAGE_PCT
from airtally.operators.runs import get_recent_runs
from airtally.plans import (
    extract,
    fetch_runs,
    land,
    layouts,
    load,
    maintain,
    push,
    reports,
)
from airtally.plans.ledger import Run
from airtally.queries import get_all_queries
from airtally.sources.staging import read_staged, stage_by_name
from airtally.sources.tables import drop_table, truncate_table
from airtally.streaming import ingest, monitors
from airtally.streaming.feed import FileStreamSource

Command = Callable[[SparkSession, Namespace], object]

COMMANDS: list[tuple[Command, tuple[opt.Option, ...]]] = []

_FEED_OPTIONS = (
    required("--inbox", "the folder in which Parquet files arrive"),
    required("--checkpoint", "the folder that records how far this stream has read"),
    option("--poll", "keep running and look for files this often, such as '5 minutes'"),
    option("--files-per-batch", "the most files to take in one batch", type=positive),
    option(
        "--state-partitions",
        "partitions of the stream's state; fixed on the first start",
        type=positive,
    ),
)
_MONITORS = {
    "hourly-means": monitors.hourly_means,
    "latest-readings": monitors.latest_readings,
    "coverage": monitors.sensor_coverage,
    "sessions": monitors.reporting_sessions,
    "open-runs": monitors.open_runs,
}
_EXTRACT_AND_LOAD_OPTIONS = (
    opt.SITES,
    opt.RESPONSES,
    opt.FOLDER,
    opt.TABLE,
    opt.LEDGER,
    *opt.SELECTION,
    opt.PAGE_CAP,
)
_BOXES_OPTION = required("--boxes", "the named regions: a table or a Parquet path")


def command(*options: opt.Option) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, using its docstring as the help text."""

    def register(handler: Command) -> Command:
        COMMANDS.append((handler, options))
        return handler

    return register


# API ingestion.


@command(*opt.SERVICE, opt.LANDING, opt.EXTRACT_ID)
def fetch_catalog(spark: SparkSession, args: Namespace) -> None:
    """Fetch the API's lists of countries and measured parameters into the landing table."""
    land.ingest_catalog(spark, args.extract_id, args.responses, service_from_args(args))


@command(*opt.SERVICE, opt.LANDING, opt.EXTRACT_ID, *opt.SELECTION)
def fetch_sites(spark: SparkSession, args: Namespace) -> None:
    """Fetch the site listing for a country and pollutant into the landing table."""
    land.ingest_site_listing(
        spark,
        args.extract_id,
        args.responses,
        service_from_args(args),
        selection_from_args(args),
    )


@command(
    *opt.SERVICE,
    opt.LANDING,
    opt.EXTRACT_ID,
    opt.SENSORS,
    *opt.TIME_RANGE,
    opt.SAVE_INTERVAL,
    option(
        "--raw", "fetch raw measurements rather than hourly means", action="store_true"
    ),
)
def fetch_readings(spark: SparkSession, args: Namespace) -> dict[str, int] | None:
    """Fetch readings for the given sensors into the landing table. Rerunning an hourly fetch resumes it."""
    fetches = plan_fetches(
        read(spark, args.sensors), args.extract_id, time_range_from_args(args)
    )
    if args.raw:
        return land.ingest_measurements(
            fetches, args.responses, service_from_args(args)
        )
    return land.ingest_hourly_pages(
        fetches, args.responses, service_from_args(args), args.save_interval
    )


@command(*opt.SERVICE, opt.LANDING, opt.EXTRACT_ID, opt.READINGS, opt.SAVE_INTERVAL)
def fetch_gaps(spark: SparkSession, args: Namespace) -> dict[str, int]:
    """Refetch gaps in the stored readings into the landing table."""
    readings = read(spark, args.readings)
    return land.refetch_gaps(
        readings,
        args.extract_id,
        args.responses,
        service_from_args(args),
        args.save_interval,
    )


@command(
    opt.RESPONSES,
    opt.LEDGER,
    required("--warnings", "the table that lists the lost requests"),
)
def close_fetches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Record each landed extract as a run in the job ledger and show the failed runs."""
    return fetch_runs.close_fetch_runs(
        read(spark, args.responses), args.ledger, args.warnings
    ).failed


@command(
    *opt.SERVICE, opt.LANDING, opt.SENSORS, opt.TABLE, opt.LEDGER, opt.SAVE_INTERVAL
)
def pull(spark: SparkSession, args: Namespace) -> Run:
    """Incrementally fetch each sensor's new readings and append them to the readings table."""
    sensors = read(spark, args.sensors)
    api_config = service_from_args(args)
    return push.pull_and_push(
        sensors,
        api_config,
        args.responses,
        args.table,
        args.ledger,
        save_interval=args.save_interval,
    )


# Building reference tables and staging files from landed responses.


@command(opt.RESPONSES, opt.TABLE, *opt.SELECTION)
def discover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a catalog of the selected sensors from the landed site listings."""
    catalog = land.discover_sensors(
        read(spark, args.responses), selection_from_args(args)
    )
    return reports.overwrite_table(catalog, args.table, layouts.SENSOR_CATALOG)


@command(opt.RESPONSES, opt.TABLE)
def merge_sites(spark: SparkSession, args: Namespace) -> dict[str, int]:
    """Upsert the landed site listings into the sites table, creating it if needed."""
    return maintain.merge_site_listing(read(spark, args.responses), args.table)


@command(opt.SITES, opt.RESPONSES, opt.FOLDER, opt.LEDGER, *opt.SELECTION, opt.PAGE_CAP)
def extract_csv(spark: SparkSession, args: Namespace) -> extract.ExtractReport:
    """Stage the selected sensors' landed readings as CSV."""
    sites = read(spark, args.sites)
    responses = read(spark, args.responses)
    return extract.extract_to_csv(
        sites,
        responses,
        args.folder,
        args.ledger,
        selection_from_args(args),
        args.page_cap,
    )


@command(
    opt.RESPONSES,
    opt.FOLDER,
    required("--save-interval", "sensors per batch", type=positive),
    option("--max-batches", "stop after this many batches", type=positive),
    opt.PAGE_CAP,
)
def extract_batches(spark: SparkSession, args: Namespace) -> str:
    """Extract all landed readings in batches, resuming after the batches already in the folder."""
    job = extract.ResumableExtract(spark, args.folder)
    return f"{job.run(read(spark, args.responses), args.save_interval, args.page_cap, args.max_batches)} batches saved"


@command(
    required("--staged", "typed readings: a table or a Parquet path"),
    opt.REQUESTS,
    opt.FOLDER,
)
def stage(spark: SparkSession, args: Namespace) -> None:
    """Stage each requested extract as Parquet, overwriting any previous extract with the same name."""
    stage_by_name(read(spark, args.staged), read(spark, args.requests), args.folder)


# Loading the readings table.


@command(
    opt.FOLDER,
    opt.TABLE,
    option(
        "--max-bad-share",
        "refuse the load above this share of bad lines",
        type=float,
        default=1.0,
    ),
    option(
        "--detect-types",
        "take the columns and their types from the files",
        action="store_true",
    ),
)
def load_csv(spark: SparkSession, args: Namespace) -> load.LoadReport:
    """Create or replace a table from CSV files."""
    if args.detect_types:
        return load.load_with_inferred_schema(spark, args.folder, args.table)
    return load.bulk_load(spark, args.folder, args.table, args.max_bad_share)


@command(
    *_EXTRACT_AND_LOAD_OPTIONS,
    option(
        "--allow-empty", "let an empty extract empty the table", action="store_true"
    ),
)
def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract to CSV, overwrite the readings table from the files, and verify the counts."""
    inputs = (
        read(spark, args.sites),
        read(spark, args.responses),
        args.folder,
        args.table,
        args.ledger,
    )
    return load.backfill(
        *inputs, selection_from_args(args), args.page_cap, allow_empty=args.allow_empty
    )


@command(
    *_EXTRACT_AND_LOAD_OPTIONS,
    *opt.TIME_RANGE,
    option(
        "--prefix",
        "the first part of the extract's name",
        default=extract.NamedExtract.prefix,
    ),
    option(
        "--region",
        "the second part of the extract's name",
        default=extract.NamedExtract.region,
    ),
)
def extract_and_push(spark: SparkSession, args: Namespace) -> push.PushReport:
    """Stage a CSV extract named by prefix, region and dates, and append the new readings from its files."""
    named_extract = extract.NamedExtract(
        args.folder, args.prefix, args.region, time_range_from_args(args)
    )
    inputs = (
        read(spark, args.sites),
        read(spark, args.responses),
        named_extract,
        args.table,
        args.ledger,
    )
    return push.extract_and_push(
        *inputs, selection_from_args(args), max_site_age=None, page_cap=args.page_cap
    )


@command(opt.FOLDER, opt.TABLE, opt.LEDGER)
def push_csv(spark: SparkSession, args: Namespace) -> push.PushReport:
    """Append new readings from the CSV files under a folder."""
    return push.push_csv(spark, args.folder, args.table, args.ledger)


@command(opt.FOLDER, opt.TABLE, opt.LEDGER)
def push_staged(spark: SparkSession, args: Namespace) -> push.PushReport:
    """Append new readings from the Parquet staging files."""
    return push.push_staged(spark, args.folder, args.table, args.ledger)


@command(opt.SENSORS, opt.RESPONSES, opt.TABLE, opt.LEDGER, opt.PAGE_CAP)
def push_latest(spark: SparkSession, args: Namespace) -> Run:
    """Append landed readings that are newer than each sensor's latest stored reading."""
    sensors = read(spark, args.sensors)
    responses = read(spark, args.responses)
    return push.push_latest(
        sensors, responses, args.table, args.ledger, page_cap=args.page_cap
    )


@command(
    opt.REQUESTS,
    opt.FOLDER,
    opt.TABLE,
    opt.LEDGER,
    option(
        "--runs-per-pass",
        "load this many extracts at a time rather than all",
        type=positive,
    ),
)
def load_backlog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load each staged extract as a tracked run, skipping those that already succeeded."""
    requests = read(spark, args.requests)
    staged = read_staged(spark, args.folder)
    return push.load_backlog(
        requests, staged, args.table, args.ledger, runs_per_pass=args.runs_per_pass
    )


# Table maintenance.


@command(opt.FOLDER, opt.TABLE)
def merge_revisions(spark: SparkSession, args: Namespace) -> dict[str, int]:
    """Merge staged readings into the table, replacing stored readings for the same sensor-hour."""
    return maintain.merge_revisions(read_staged(spark, args.folder), args.table)


@command(
    opt.TABLE,
    option("--months", "compact only these months, such as 2025-07", nargs="+"),
)
def compact(spark: SparkSession, args: Namespace) -> maintain.CompactionReport:
    """Rewrite the readings table, deduplicated to one row per sensor-hour."""
    return maintain.compact(spark, args.table, args.months or ())


@command(
    opt.READINGS,
    opt.TABLE,
    option(
        "--min-coverage",
        "reject hours measured for less than this percent",
        type=float,
        default=MIN_COVERAGE_PCT,
    ),
)
def clean(spark: SparkSession, args: Namespace) -> dict[str, int]:
    """Write valid readings to a table and invalid readings to its rejects table."""
    return maintain.clean(read(spark, args.readings), args.table, args.min_coverage)


@command(opt.TABLE)
def truncate(spark: SparkSession, args: Namespace) -> None:
    """Truncate a table, keeping its schema."""
    truncate_table(spark, args.table)


@command(opt.TABLE)
def drop(spark: SparkSession, args: Namespace) -> None:
    """Drop a table so that the next job recreates it with the current schema."""
    drop_table(spark, args.table)


# Reports.


@command(opt.READINGS, *opt.TIME_RANGE)
def coverage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show how much of a time range each sensor's stored readings cover."""
    return sensor_coverage(read(spark, args.readings), time_range_from_args(args))


@command(opt.SITES, opt.RESPONSES, *opt.SELECTION, *opt.TIME_RANGE, opt.PAGE_CAP)
def landed_coverage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show how much of a time range the selected sensors' landed responses cover."""
    sites = read(spark, args.sites)
    responses = read(spark, args.responses)
    return regional_coverage(
        sites,
        responses,
        selection_from_args(args),
        time_range_from_args(args),
        args.page_cap,
    )


@command(opt.TABLE)
def top_sensors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the ten sensors with the most rows in a table."""
    return load.get_top_sensors(spark, args.table)


@command(opt.TABLE)
def describe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the name, type and value count of each column in a table."""
    return counts.describe_columns(spark.table(args.table))


@command(opt.READINGS)
def preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the first ten readings in arrival order."""
    return counts.preview(read(spark, args.readings))


@command(opt.LEDGER)
def jobs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the ten most recently started runs."""
    return get_recent_runs(read(spark, args.ledger))


@command(
    opt.READINGS,
    opt.TABLE,
    option("--folder", "after a push of this staging folder, refresh only its days"),
)
def summarise(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build or refresh the daily per-sensor summary table."""
    if args.folder:
        return reports.refresh_daily_summary(
            args.readings, read_staged(spark, args.folder), args.table
        )
    return reports.build_daily_summary(read(spark, args.readings), args.table)


@command(
    opt.READINGS,
    opt.SITES,
    opt.TABLE,
    option("--pollutants", "a column each", nargs="+", default=POLLUTANTS),
)
def site_hours(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the hourly per-site table, pivoted to one column per pollutant."""
    reports.build_site_hours(
        read(spark, args.readings), read(spark, args.sites), args.table, args.pollutants
    )
    return spark.table(args.table)


@command(opt.READINGS, opt.SITES, _BOXES_OPTION, opt.TABLE)
def region_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the regional PM2.5 table, aggregated by month, by year and overall."""
    inputs = (read(spark, source) for source in (args.readings, args.sites, args.boxes))
    return reports.build_region_report(*inputs, args.table)


@command(
    option("name", "one of: %(choices)s", choices=get_all_queries(), metavar="NAME"),
    required("--data-dir", "a folder with one Parquet file or directory per table"),
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a data folder."""
    return get_all_queries()[args.name](spark, args.data_dir)


# Streaming.


@command(
    *_FEED_OPTIONS,
    opt.FOLDER,
    required("--table", "the table that remembers which pages were taken"),
)
def stream_pages(spark: SparkSession, args: Namespace) -> None:
    """Stage readings from incoming API responses, deduplicating by page."""
    ingest.flatten_pages(
        spark, _feed_from_args(args), args.folder, args.table
    ).awaitTermination()


@command(*_FEED_OPTIONS, opt.TABLE, opt.LEDGER)
def stream_staged(spark: SparkSession, args: Namespace) -> None:
    """Append new readings from incoming staging files."""
    ingest.ingest_staged(
        spark, _feed_from_args(args), args.table, args.ledger
    ).awaitTermination()


@command(*_FEED_OPTIONS, opt.TABLE, opt.SITES, _BOXES_OPTION)
def stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of high-PM2.5 alerts by region and hour from incoming staging files."""
    sites = read(spark, args.sites)
    boxes = read(spark, args.boxes)
    monitors.region_alerts(
        spark, _feed_from_args(args), args.table, sites, boxes
    ).awaitTermination()


@command(
    option("report", "the report to keep current", choices=_MONITORS),
    *_FEED_OPTIONS,
    opt.TABLE,
)
def stream_report(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a report table from incoming files."""
    _MONITORS[args.report](spark, _feed_from_args(args), args.table).awaitTermination()


def _feed_from_args(args: Namespace) -> FileStreamSource:
    return FileStreamSource(
        args.inbox,
        args.checkpoint,
        args.poll,
        args.files_per_batch,
        args.state_partitions,
    )
