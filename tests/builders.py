"""Test data builders and result helpers. All sensors, sites and responses built here are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta, timezone
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.plans.ledger import Clock

START = datetime(2024, 1, 1, tzinfo=UTC)
PACIFIC = timezone(timedelta(hours=-8))
NAN, INF = float("nan"), float("inf")


def at(hours: float = 0, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return START + timedelta(days=days, hours=hours)


def make_ticking_clock() -> Clock:
    """Return a fake clock that advances by one second on each call."""
    ticks = count()
    return lambda: datetime(2025, 8, 2, tzinfo=UTC) + timedelta(seconds=next(ticks))


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema. Missing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps in UTC."""
    rows = [
        tuple(row.values())
        for row in df.select(*(columns or "*")).toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    """Collect the values of one column as a sorted list."""
    return [value for (value,) in collect_rows(df, column)]


def list_table_files(spark: SparkSession, *tables: str) -> set[str]:
    """Refresh the given tables and return the paths of their current data files."""
    for table in tables:
        spark.catalog.refreshTable(table)
    return {path for table in tables for path in spark.table(table).inputFiles()}


def get_parent_dirs(paths: Iterable[str]) -> set[str]:
    """Return the distinct parent directories of the given paths."""
    return {path.rpartition("/")[0] for path in paths}


def reading(
    sensor_id: int | None,
    start: datetime | None,
    value: float | None = 1.0,
    **overrides: object,
) -> dict:
    """Build a valid one-hour PM2.5 reading, then apply ``overrides``."""
    end = start and start + timedelta(hours=1)
    return {
        "sensor_id": sensor_id,
        "value": value,
        "units": "µg/m³",
        "pollutant": "pm25",
        "datetime_from_utc": start,
        "datetime_from_local": start and start.astimezone(PACIFIC).isoformat(),
        "datetime_to_utc": end,
        "datetime_to_local": end and end.astimezone(PACIFIC).isoformat(),
        "coverage_pct": 100.0,
    } | overrides


def hourly(spark: SparkSession, readings: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of hourly readings, assigning ``ingest_seq`` in input order."""
    return make_df(
        spark,
        schemas.HOURLY,
        ({"ingest_seq": seq} | row for seq, row in enumerate(readings, 1)),
    )


def make_full_day_readings(
    spark: SparkSession, daily_values_by_sensor: dict[int, Iterable[float | None]]
) -> DataFrame:
    """Build 24 hourly readings with a constant value per sensor and day. Days whose value is ``None`` are skipped."""
    rows = [
        reading(sensor_id, at(hour, day), float(value))
        for sensor_id, daily_values in daily_values_by_sensor.items()
        for day, value in enumerate(daily_values)
        if value is not None
        for hour in range(24)
    ]
    return hourly(spark, rows)


def staged(
    spark: SparkSession, readings: Iterable[dict], first_seq: int = 1001
) -> DataFrame:
    """Build a DataFrame of staged readings, assigning ``ingest_seq`` in input order."""
    metadata = {"extract_id": "ex", "staged_at": START}
    rows = (
        {"ingest_seq": seq} | metadata | row
        for seq, row in enumerate(readings, first_seq)
    )
    return make_df(spark, schemas.STAGED_HOURLY, rows)


def site(
    site_id: int,
    lat: float | None,
    lon: float | None,
    *sensors: int | tuple,
    **overrides: object,
) -> dict:
    """Build a US site record. Each sensor is either an ID (defaults to PM2.5) or an ``(id, pollutant)`` pair."""
    sensor_pairs = (
        sensor if isinstance(sensor, tuple) else (sensor, "pm25") for sensor in sensors
    )
    return {
        "id": site_id,
        "name": f"Site {site_id}",
        "country": {"code": "US"},
        "coordinates": {"latitude": lat, "longitude": lon},
        "sensors": [
            {"id": sensor_id, "parameter": {"name": pollutant}}
            for sensor_id, pollutant in sensor_pairs
        ],
    } | overrides


def sites(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a locations DataFrame from site records."""
    return make_df(spark, schemas.LOCATIONS, rows)


def make_api_entry(
    start: datetime, value: float | None = 1.0, units: str = "µg/m³"
) -> dict:
    """Build one hourly reading in the API response format."""

    def format_utc_and_local(timestamp: datetime) -> dict:
        return {
            "utc": timestamp.strftime("%Y-%m-%dT%H:%M:%SZ"),
            "local": timestamp.astimezone(PACIFIC).isoformat(),
        }

    return {
        "value": value,
        "parameter": {"name": "pm25", "units": units},
        "period": {
            "datetimeFrom": format_utc_and_local(start),
            "datetimeTo": format_utc_and_local(start + timedelta(hours=1)),
        },
        "coverage": {"percentCoverage": 100},
    }


def page(
    sensor_id: int | None, page_number: int, *results: dict | None, **overrides: object
) -> dict:
    """Build a successful API response containing hourly ``results``, then apply ``overrides``."""
    return {
        "extract_id": "ex",
        "endpoint": "hours",
        "sensor_id": sensor_id,
        "page": page_number,
        "status": 200,
        "body": json.dumps({"results": results}),
        "fetched_at": START,
    } | overrides


def responses(spark: SparkSession, *pages: dict, first_id: int = 1) -> DataFrame:
    """Build a DataFrame of API responses, assigning ``response_id`` in input order."""
    return make_df(
        spark,
        schemas.API_PAGES,
        ({"response_id": n} | row for n, row in enumerate(pages, first_id)),
    )
