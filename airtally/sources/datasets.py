"""Load tables from a data directory: one Parquet file or directory each, named ``<table>.parquet`` or ``<table>``.

The location of a catalog database also works as a data directory if its tables use the names below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.balance import spread
from airtally.scratch import path_exists

TABLE_SCHEMAS = {
    "api_pages": schemas.API_PAGES,
    "catalog_pages": schemas.CATALOG_PAGES,
    "csv_lines": schemas.CSV_LINES,
    "extract_requests": schemas.EXTRACT_REQUESTS,
    "hourly": schemas.HOURLY,
    "job_ledger": schemas.JOB_LEDGER,
    "locations": schemas.LOCATIONS,
    "measurements": schemas.MEASUREMENTS,
    "region_boxes": schemas.REGION_BOXES,
    "sensor_list": schemas.SENSOR_LIST,
    "staged_hourly": schemas.STAGED_HOURLY,
}


def get_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    parquet_path = f"{data_dir}/{table}.parquet"
    return parquet_path if path_exists(spark, parquet_path) else f"{data_dir}/{table}"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data directory, keeping only the columns in its declared schema."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table])
    df = spark.read.schema(schema).parquet(get_table_path(spark, data_dir, table))
    return df.drop(*set(df.columns).difference(schema.names))


def load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed responses, distributed across tasks for jobs that parse most of the bodies."""
    return spread(load(spark, data_dir, "api_pages"), "response_id")


def load_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the staged CSV files, distributed across tasks for parsing."""
    return spread(load(spark, data_dir, "csv_lines"), "file_name", "line_no")
