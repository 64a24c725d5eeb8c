"""Schemas, keys and partitioning for the tables maintained by the batch jobs."""

from airtally import schemas
from airtally.sources.partitions import Folders, Period
from airtally.sources.responses import ENDPOINT_PARTITIONER
from airtally.sources.tables import Layout

READING_MONTH_PARTITION = Period("month", "datetime_from_utc")
EXTRACT_PARTITION = Folders("extract_id")

# ``ingest_seq`` orders rows that share a key. ``loaded_by`` identifies the run that inserted the row; it is null
# for bulk loads.
READINGS = Layout(
    f"{schemas.HOURLY}, loaded_by string",
    schemas.READING_KEY,
    (READING_MONTH_PARTITION,),
    "sensor_id",
)
REJECTED_READINGS = Layout(f"{schemas.HOURLY}, reject_reason string")

# High watermark per sensor and partition of a readings table, with the partition version it was computed from.
SENSOR_WATERMARKS = Layout(
    "part string, version string, sensor_id bigint, datetime_to_utc timestamp"
)

REJECTED_LINES = Layout(f"{schemas.CSV_LINES}, outcome string")

RESPONSES = Layout(
    schemas.API_PAGES, ("response_id",), (ENDPOINT_PARTITIONER, EXTRACT_PARTITION)
)
REJECTED_RESPONSES = Layout(f"{schemas.API_PAGES}, problem string", ("response_id",))
FAILED_REQUESTS = Layout(
    "extract_id string, endpoint string, sensor_id bigint, page int, last_status int"
)

SITE_LISTINGS = Layout(f"response_id bigint, position int, {schemas.LOCATIONS}")
SITES = Layout(schemas.LOCATIONS, ("id",))
SENSOR_CATALOG = Layout(
    """sensor_id bigint, location_id bigint, location_name string, lat double, lon double,
    last_utc string, last_local string"""
)

DAILY_SUMMARY = Layout(
    """sensor_id bigint, utc_day date, n_readings bigint, mean_value double, min_value double,
    max_value double, refreshed boolean""",
    ("sensor_id", "utc_day"),
    (Period("month", "utc_day"),),
    "sensor_id",
)
SENSOR_COUNTS = Layout("sensor_id bigint, n_readings bigint")
DAILY_SKETCHES = Layout("utc_day date, n_rows bigint, sensors binary", ("utc_day",))
REGION_REPORT = Layout(
    "region_code string, period string, n_sensors bigint, n_readings bigint, mean_value double, max_value double"
)


def rejects_table_name(table: str) -> str:
    """Return the name of the quarantine table for rows rejected from ``table``."""
    return f"{table}_rejects"


def bad_lines_table_name(table: str) -> str:
    """Return the name of the quarantine table for CSV lines rejected by bulk and incremental loads into ``table``."""
    return f"{table}_bad_lines"


def change_log_table_name(table: str) -> str:
    """Return the name of the change log for ``table``: the rows written by its latest merge, each with its ``action``."""
    return f"{table}_changes"


def watermarks_table_name(table: str) -> str:
    """Return the name of the table of per-sensor watermarks used by incremental loads into ``table``."""
    return f"{table}_record_ends"


def unlisted_sensors_table_name(table: str) -> str:
    """Return the name of the table of sensors excluded from the site-hour table ``table``."""
    return f"{table}_unlisted"
