"""Queries for validating staged CSV files before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import csv_checks
from airtally.queries import sql_parts as sql
from airtally.schemas import READING_COLUMNS, READING_TYPES
from airtally.sources.datasets import load_csv_lines


def _build_type_check_sql(column: str, data_type: str) -> str:
    return {
        "bigint": rf"(regexp_full_match({column}, '[+-]?\d+') AND try_cast({column} AS bigint) IS NOT NULL)",
        "double": rf"regexp_full_match({column}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')",
        "timestamp": f"({sql.parse_timestamp(column)} IS NOT NULL)",
        "string": "true",
    }[data_type]


_SPLIT_LINES = """(SELECT *, [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
    FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS fields FROM csv_lines)"""
_HEADERS = f"(SELECT file_name, fields AS names FROM {_SPLIT_LINES} WHERE line_no = 1 AND line <> '')"
_RAW_FIELD_COLUMNS = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in READING_COLUMNS
)
_ALL_TYPES_VALID = " AND ".join(
    f"({name} IS NULL OR {_build_type_check_sql(name, data_type)})"
    for name, data_type in READING_TYPES.items()
)

VALIDATED_LINES = f"""(
SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN line = '' THEN 'empty'
    WHEN len(fields) IS DISTINCT FROM len(names) THEN 'bad_shape'
    WHEN {_ALL_TYPES_VALID} THEN 'good' ELSE 'bad_type' END AS outcome
FROM (SELECT *, {_RAW_FIELD_COLUMNS} FROM {_SPLIT_LINES} LEFT JOIN {_HEADERS} USING (file_name)))"""


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each staged file's header and count its valid and invalid lines.

    Uses the same validation as the bulk load, so it previews what the load would reject.
    """
    return csv_checks.audit_files(load_csv_lines(spark, data_dir))


CSV_LOAD_AUDIT_SQL = f"""
SELECT file_name, (9 - len(list_intersect(coalesce(names, []), {list(READING_COLUMNS)})))::int AS n_missing_columns,
    names IS NOT DISTINCT FROM {list(READING_COLUMNS)} AS standard_header,
    count(*) FILTER (outcome = 'empty') AS n_empty, count(*) FILTER (outcome = 'bad_shape') AS n_bad_shape,
    count(*) FILTER (outcome = 'bad_type') AS n_bad_type, count(*) FILTER (outcome = 'good') AS n_good
FROM {VALIDATED_LINES} GROUP BY file_name, names"""


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each staged file.

    All values are scanned, so a column unexpectedly inferred as string has at least one malformed field.
    """
    return csv_checks.infer_types(load_csv_lines(spark, data_dir))


CSV_INFER_SCHEMA_SQL = f"""
WITH header_fields AS (
    SELECT file_name, len(names) AS width, unnest(names) AS column_name, generate_subscripts(names, 1)::int AS position
    FROM {_HEADERS}
), texts AS (
    SELECT h.*, nullif(fields[position], '') AS field
    FROM header_fields h LEFT JOIN {_SPLIT_LINES} l ON l.file_name = h.file_name AND line_no > 1 AND len(fields) = width
)
SELECT file_name, position, column_name, count(field) AS n_values, CASE
    WHEN count(field) = 0 OR suffix(column_name, '_local') THEN 'string'
    WHEN bool_and(field IS NULL OR {_build_type_check_sql("field", "bigint")}) THEN 'bigint'
    WHEN bool_and(field IS NULL OR {_build_type_check_sql("field", "double")}) THEN 'double'
    WHEN bool_and(field IS NULL OR {_build_type_check_sql("field", "timestamp")}) THEN 'timestamp'
    ELSE 'string' END AS detected_type
FROM texts GROUP BY file_name, position, column_name"""
