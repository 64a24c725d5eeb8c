"""DuckDB SQL fragments shared across queries."""

READING_SELECT_LIST = """sensor_id, value, units, pollutant, datetime_from_utc, datetime_from_local,
    datetime_to_utc, datetime_to_local, coverage_pct"""
KEY_COLUMNS = "sensor_id, datetime_from_utc"
KEY_NOT_NULL = "sensor_id IS NOT NULL AND datetime_from_utc IS NOT NULL"
IS_USABLE_VALUE = "isfinite(value) AND value >= 0"
IS_VALID_RESPONSE = "coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)"
IN_MAIN_BOX = "coalesce(country_code, 'US') = 'US' AND lat BETWEEN 32.5 AND 42.0 AND lon BETWEEN -124.5 AND -114.0"
HAS_COORDINATES = "lat <> 0 AND lon <> 0 AND NOT isnan(lat) AND NOT isnan(lon)"
IN_NAMED_BOX = (
    f"{HAS_COORDINATES} AND lat BETWEEN south AND north AND lon BETWEEN west AND east"
)
HAS_VALID_COORDINATES = (
    f"{HAS_COORDINATES} AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
)
DISTANCE_KM = """2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))"""


def parse_timestamp(expr: str) -> str:
    """Return a SQL expression that parses an ISO-8601 timestamp, yielding null for invalid input."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS timestamptz) END"


def deduplicate_readings(table: str, direction: str = "ASC") -> str:
    """Return a subquery that deduplicates a table by sensor and hour, ordered by ``ingest_seq``."""
    return f"""(SELECT * FROM {table} WHERE {KEY_NOT_NULL}
    QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY ingest_seq {direction}) = 1)"""


def elements(responses: str) -> str:
    """Return a subquery that explodes each response's results into one row per element ``e``, with its ``position``."""
    return f"""(SELECT * EXCLUDE (body, results), unnest(results) AS e, generate_subscripts(results, 1)::int AS position
    FROM (SELECT *, json_extract(body, '$.results[*]') AS results FROM {responses}))"""


def filter_valid_responses(endpoint: str, table: str = "api_pages") -> str:
    """Return a subquery that selects the valid responses for an endpoint."""
    return (
        f"(SELECT * FROM {table} WHERE endpoint = '{endpoint}' AND {IS_VALID_RESPONSE})"
    )


def flatten_readings(responses: str) -> str:
    """Return a subquery that flattens responses into one row per reading."""
    return f"""(SELECT extract_id, page, response_id, position, sensor_id,
    try_cast(e ->> '$.value' AS double) AS value,
    e ->> '$.parameter.units' AS units, e ->> '$.parameter.name' AS pollutant,
    {parse_timestamp("e ->> '$.period.datetimeFrom.utc'")} AS datetime_from_utc,
    e ->> '$.period.datetimeFrom.local' AS datetime_from_local,
    {parse_timestamp("e ->> '$.period.datetimeTo.utc'")} AS datetime_to_utc,
    e ->> '$.period.datetimeTo.local' AS datetime_to_local,
    try_cast(e ->> '$.coverage.percentCoverage' AS double) AS coverage_pct
    FROM {elements(responses)})"""


READINGS = f"(SELECT * FROM {deduplicate_readings('hourly')} WHERE {IS_USABLE_VALUE})"
PM25_READINGS = f"(SELECT * FROM {READINGS} WHERE pollutant = 'pm25')"
PM25_DAYS = f"""(SELECT sensor_id, datetime_from_utc::date AS utc_day, count(*) AS n, avg(value) AS mean
    FROM {PM25_READINGS} GROUP BY ALL)"""

DEDUPLICATED_PAGES = f"""(SELECT *, len(json_extract(body, '$.results[*]')) AS n_entries
    FROM {filter_valid_responses("hours")} WHERE sensor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY extract_id, sensor_id, page ORDER BY response_id) = 1)"""
CONSUMED_PAGES = f"""(SELECT * FROM {DEDUPLICATED_PAGES} WHERE page BETWEEN 1 AND 100 AND n_entries > 0
    QUALIFY row_number() OVER (PARTITION BY extract_id, sensor_id ORDER BY page) = page)"""
EXTRACTED_READINGS = flatten_readings(CONSUMED_PAGES)

SITES = """(SELECT id AS location_id, name AS location_name, country.code AS country_code,
    coordinates.latitude AS lat, coordinates.longitude AS lon, datetime_last.utc AS last_utc, sensors
    FROM locations)"""
SENSOR_LISTINGS = f"""(SELECT * EXCLUDE (sensor, sensors), sensor.id AS sensor_id, sensor.parameter.name AS listed_as
    FROM (SELECT *, unnest(sensors) AS sensor FROM {SITES}) WHERE sensor.id IS NOT NULL)"""
SELECTED_SENSORS = f"(SELECT sensor_id FROM {SENSOR_LISTINGS} WHERE listed_as = 'pm25' AND {IN_MAIN_BOX})"
REGION_MEMBERS = f"(SELECT DISTINCT region_code, sensor_id FROM {SENSOR_LISTINGS} JOIN region_boxes ON {IN_NAMED_BOX})"
RAW_SITES = f"""(SELECT response_id, position, try_cast(e ->> '$.id' AS bigint) AS id, e ->> '$.name' AS name,
    e ->> '$.country.code' AS country_code,
    try_cast(e ->> '$.coordinates.latitude' AS double) AS lat,
    try_cast(e ->> '$.coordinates.longitude' AS double) AS lon,
    e ->> '$.datetimeLast.utc' AS last_utc, e ->> '$.datetimeLast.local' AS last_local,
    coalesce(json_extract(e, '$.sensors[*]'), []) AS sensors
    FROM {elements(filter_valid_responses("locations"))})"""

NEW_STAGED_ROWS = f"SELECT ingest_seq, {READING_SELECT_LIST} FROM {deduplicate_readings('staged_hourly')} ANTI JOIN hourly USING ({KEY_COLUMNS})"
