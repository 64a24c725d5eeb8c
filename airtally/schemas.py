"""Explicit schemas as DDL strings. Schemas are only inferred when a caller requests it."""

# Records in the ``results`` array of an API response.

_TIMESTAMP_STRUCT = "struct<utc: string, local: string>"
_SITE_FIELDS = """
    id bigint, name string, country struct<code: string>,
    coordinates struct<latitude: double, longitude: double>,
    sensors array<struct<id: bigint, parameter: struct<name: string>>>"""

COUNTRY_RECORD = "id bigint, code string, name string"
PARAMETER_RECORD = (
    "id bigint, name string, displayName string, units string, description string"
)
SITE_RECORD = f"{_SITE_FIELDS}, datetimeLast {_TIMESTAMP_STRUCT}"
READING_RECORD = f"""
    value double, parameter struct<name: string, units: string>,
    period struct<datetimeFrom: {_TIMESTAMP_STRUCT}, datetimeTo: {_TIMESTAMP_STRUCT}>,
    coverage struct<percentCoverage: double>"""

# Flattened reading. Local times are stored as strings because Spark timestamps drop the UTC offset.
# The key uses UTC because a local hour repeats when daylight saving time ends.

READING_TYPES = {
    "sensor_id": "bigint",
    "value": "double",
    "units": "string",
    "pollutant": "string",
    "datetime_from_utc": "timestamp",
    "datetime_from_local": "string",
    "datetime_to_utc": "timestamp",
    "datetime_to_local": "string",
    "coverage_pct": "double",
}
READING_COLUMNS = tuple(READING_TYPES)
READING_KEY = ("sensor_id", "datetime_from_utc")

# Job ledger row.

LEDGER_TYPES = {
    "job_id": "string",
    "job_name": "string",
    "start_time": "timestamp",
    "end_time": "timestamp",
    "status": "string",
    "notes": "string",
    "error_message": "string",
    "rows_inserted": "bigint",
    "source_start_time": "timestamp",
    "source_end_time": "timestamp",
}
LEDGER_COLUMNS = tuple(LEDGER_TYPES)
LEDGER_REQUIRED_COLUMNS = ("job_id", "job_name", "start_time", "status")
RUN_KEY = ("job_id", "job_name", "start_time")
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


# Table schemas.

READINGS = to_ddl(READING_TYPES)
HOURLY = f"ingest_seq bigint, {READINGS}"
STAGED_HOURLY = f"ingest_seq bigint, extract_id string, staged_at timestamp, {READINGS}"
MEASUREMENTS = """
    sensor_id bigint, value double, units string, pollutant string,
    datetime_from_utc timestamp, datetime_to_utc timestamp, received_at timestamp"""
API_PAGES = """
    response_id bigint, extract_id string, endpoint string, sensor_id bigint, page int, status int,
    body string, error string, rate_limit int, rate_remaining int, rate_reset int, fetched_at timestamp"""
CATALOG_PAGES = "response_id bigint, endpoint string, page int, status int, body string, fetched_at timestamp"
CSV_LINES = "file_name string, line_no bigint, line string"
LOCATIONS = f"{_SITE_FIELDS}, datetime_last {_TIMESTAMP_STRUCT}"
SENSOR_LIST = "sensor_id bigint, added_at timestamp"
JOB_LEDGER = to_ddl(LEDGER_TYPES)
EXTRACT_REQUESTS = """
    extract_id string, name_prefix string, region_code string,
    date_from string, date_to string, requested_at timestamp"""
REGION_BOXES = (
    "region_code string, south double, north double, west double, east double"
)
