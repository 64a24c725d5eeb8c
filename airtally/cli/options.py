"""Shared CLI options and helpers that convert them to job arguments."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from airtally import config
from airtally.config import Box, Selection, TimeRange
from airtally.sources.service import HttpTransport, ApiConfig

Option = Callable[[ArgumentParser], object]


def option(flag: str, help_text: str, **kwargs: object) -> Option:
    """Define a CLI option, appending its default value, if any, to the help text."""
    default_suffix = "" if kwargs.get("default") is None else " (default: %(default)s)"
    return lambda parser: parser.add_argument(
        flag, help=help_text + default_suffix, **kwargs
    )


def required(flag: str, help_text: str, **kwargs: object) -> Option:
    """Define a required CLI option."""
    return option(flag, help_text, required=True, **kwargs)


def instant(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def box(text: str) -> Box:
    """Parse a bounding box given as ``south,north,west,east`` in degrees."""
    return Box(*map(float, text.split(",")))


def positive(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


TABLE = required("--table", "the table to work on")
LEDGER = required("--ledger", "the job ledger table")
FOLDER = required("--folder", "the staging folder")
LANDING = required("--responses", "the table in which responses are landed")
EXTRACT_ID = required("--extract-id", "the name under which the responses are landed")
PAGE_CAP = option(
    "--page-cap",
    "the pages in one part of an hourly fetch",
    type=positive,
    default=config.MAX_PAGES,
)
SAVE_INTERVAL = option(
    "--save-interval",
    "sensors between saves",
    type=positive,
    default=config.SAVE_INTERVAL,
)

RESPONSES = required("--responses", "landed responses: a table or a Parquet path")
READINGS = required("--readings", "stored readings: a table or a Parquet path")
SITES = required("--sites", "the site register: a table or a Parquet path")
SENSORS = required(
    "--sensors",
    "the sensors to pull: a table or a Parquet path with a sensor_id column",
)
REQUESTS = required("--requests", "the extract requests: a table or a Parquet path")

SELECTION = (
    option(
        "--country",
        "the country code of the sites, or empty for any",
        default=Selection.country,
    ),
    option("--pollutant", "the pollutant of the sensors", default=Selection.pollutant),
    option(
        "--box", "south,north,west,east in degrees", type=box, default=Selection.box
    ),
    option(
        "--keep-zero",
        "take a coordinate of 0 as real rather than unknown",
        action="store_true",
    ),
    option(
        "--max-site-age",
        "take only sites that have reported within this many days",
        type=positive,
    ),
)
TIME_RANGE = (
    option(
        "--start",
        "the start of the range",
        type=instant,
        default=config.BACKFILL_RANGE.start,
    ),
    option(
        "--end",
        "the end of the range, included",
        type=instant,
        default=config.BACKFILL_RANGE.end,
    ),
)
SERVICE = (
    required(
        "--base-url",
        f"the address of the service; executors read its key from {HttpTransport.key_variable}",
    ),
    option(
        "--lanes", "tasks that share the quota", type=positive, default=ApiConfig.lanes
    ),
    option(
        "--pause",
        "seconds between any two requests",
        type=float,
        default=ApiConfig.pause_seconds,
    ),
    option("--attempts", "tries per page", type=positive, default=ApiConfig.attempts),
    PAGE_CAP,
)


def selection_from_args(args: Namespace) -> Selection:
    """Build the sensor filter from the ``SELECTION`` options."""
    active_since = args.max_site_age and datetime.now(UTC) - timedelta(
        days=args.max_site_age
    )
    return Selection(
        args.country or None, args.pollutant, args.box, not args.keep_zero, active_since
    )


def time_range_from_args(args: Namespace) -> TimeRange:
    """Build the time range from the ``TIME_RANGE`` options."""
    return TimeRange(args.start, args.end)


def service_from_args(args: Namespace) -> ApiConfig:
    """Build the API configuration from the ``SERVICE`` options."""
    return ApiConfig(
        HttpTransport(args.base_url),
        args.lanes,
        args.pause,
        args.attempts,
        page_cap=args.page_cap,
    )


def read(spark: SparkSession, source: str) -> DataFrame:
    """Read ``source`` as a Parquet path if it contains a slash, otherwise as a catalog table."""
    return spark.read.parquet(source) if "/" in source else spark.table(source)
