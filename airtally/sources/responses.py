"""Parse landed API responses into typed rows."""

from __future__ import annotations

import logging
import uuid
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from airtally import schemas
from airtally.functions.csv_text import NUMBER_PATTERNS
from airtally.functions.times import parse_instant
from airtally.sources.partitions import Folders

log = logging.getLogger(__name__)

HOURS = "hours"
MEASUREMENTS = "measurements"
LOCATIONS = "locations"
COUNTRIES, PARAMETERS = "countries", "parameters"
LISTING_ENDPOINTS = (LOCATIONS, COUNTRIES, PARAMETERS)

# Empty record schema: the elements of ``results`` are counted but not decoded.
NO_FIELDS = ""

ENDPOINT_PARTITIONER = Folders("endpoint")

# Size of the ``ingest_seq`` range reserved for each response: 1000 times the requested page size.
_ENTRIES_PER_RESPONSE = 1_000_000

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}

# Random JSON key that cannot collide with a key in a response body.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def filter_by_endpoint(responses_df: DataFrame, endpoint: str) -> DataFrame:
    """Filter responses to one endpoint, with partition pruning if the table is partitioned by endpoint."""
    if ENDPOINT_PARTITIONER.name in responses_df.columns:
        responses_df = responses_df.filter(
            F.col(ENDPOINT_PARTITIONER.name)
            == ENDPOINT_PARTITIONER.label(F.lit(endpoint))
        )
    return responses_df.filter(F.col("endpoint") == endpoint)


def parse_bodies(responses_df: DataFrame, record_schema: str = NO_FIELDS) -> DataFrame:
    """Parse each response body, adding ``results`` (an array of ``record_schema``) and ``problem``.

    ``problem`` is ``failed`` if the status is not 200, ``malformed`` if the body is not a single JSON object, and
    null otherwise. This prevents a truncated body from being mistaken for the empty last page. Neither ``problem``
    nor the number of results depends on ``record_schema``: a field of the wrong type just becomes null.
    """
    # Spark's parser ignores anything after the first JSON value. To detect trailing content, wrap the body in an
    # array followed by a sentinel. The array has exactly those two items only if the body is a single value.
    envelope = F.when(
        F.col("status") == 200,
        F.concat(
            F.lit(f'{{"{_SENTINEL}":['), "body", F.lit(f',{{"{_SENTINEL}":1}}]}}')
        ),
    )
    item_schema = f"struct<results: array<struct<{record_schema}>>, {_SENTINEL}: int>"
    typed = F.col("_typed")

    # The typed parser cannot distinguish a syntax error from a type mismatch. The few bodies it rejects are
    # reparsed one nesting level at a time as strings, which accept any value.
    raw_items = F.from_json(
        envelope, f"{_SENTINEL} array<string>, unread string", _STRICT_JSON_OPTIONS
    )
    lenient_items = F.expr(
        f"transform(_texts.{_SENTINEL}, item -> {_lenient_parse_sql('item', item_schema)})"
    )
    items = F.when(typed["unread"].isNull(), typed[_SENTINEL]).when(
        F.col("_texts.unread").isNull(), lenient_items
    )

    is_single_value = (F.array_size("_items") == 2) & F.get("_items", 1)[
        _SENTINEL
    ].isNotNull()
    is_valid = is_single_value & F.col("body").rlike(r"\A\s*\{")
    problem = (
        F.when(is_valid, None)
        .when(F.col("status") == 200, "malformed")
        .otherwise("failed")
    )
    return (
        responses_df.withColumn(
            "_typed",
            F.from_json(
                envelope,
                f"{_SENTINEL} array<{item_schema}>, unread string",
                _STRICT_JSON_OPTIONS,
            ),
        )
        .withColumn("_texts", F.when(typed["unread"].isNotNull(), raw_items))
        # The generator blocks predicate pushdown, so downstream filters do not parse the body again.
        .withColumn("_items", F.explode(F.array(items)))
        .withColumns(
            {
                "problem": problem,
                "results": F.when(is_valid, F.get("_items", 0)["results"]),
            }
        )
        .drop("_typed", "_texts", "_items")
    )


def get_unusable_responses(responses_df: DataFrame) -> DataFrame:
    """Return the failed and malformed responses with all of their columns, plus ``problem``."""
    return (
        parse_bodies(responses_df).filter(F.col("problem").isNotNull()).drop("results")
    )


def report_unusable(responses_df: DataFrame) -> dict[str, int]:
    """Count the failed and malformed responses, and log a warning if there are any."""
    counts = dict(
        get_unusable_responses(responses_df).groupBy("problem").count().collect()
    )
    if counts:
        log.warning("skipping unusable responses: %s", counts)
    return counts


def explode_results(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``results`` into rows of ``response_id``, 1-based ``position``, ``extra_cols`` and the record fields."""
    exploded_df = parsed_df.select(
        "response_id", *extra_cols, F.posexplode("results").alias("index", "record")
    )
    return exploded_df.select(
        "response_id", (F.col("index") + 1).alias("position"), *extra_cols, "record.*"
    )


def read_countries(responses_df: DataFrame) -> DataFrame:
    """Parse the countries from the listing responses."""
    return explode_results(
        parse_bodies(
            filter_by_endpoint(responses_df, COUNTRIES), schemas.COUNTRY_RECORD
        )
    )


def read_parameters(responses_df: DataFrame) -> DataFrame:
    """Parse the parameters (measurable quantities) from the listing responses."""
    parameters_df = explode_results(
        parse_bodies(
            filter_by_endpoint(responses_df, PARAMETERS), schemas.PARAMETER_RECORD
        )
    )
    return parameters_df.withColumnRenamed("displayName", "display_name")


def read_sites(responses_df: DataFrame) -> DataFrame:
    """Parse the sites from the listing responses, using the nested schema of the ``locations`` table."""
    sites_df = explode_results(
        parse_bodies(filter_by_endpoint(responses_df, LOCATIONS), schemas.SITE_RECORD)
    )
    return sites_df.withColumnRenamed("datetimeLast", "datetime_last")


def read_readings(responses_df: DataFrame, endpoint: str = HOURS) -> DataFrame:
    """Parse the hourly means or raw measurements and flatten them with ``flatten_readings``."""
    return flatten_readings(
        parse_bodies(filter_by_endpoint(responses_df, endpoint), schemas.READING_RECORD)
    )


def flatten_readings(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten parsed response results into the nine reading columns, followed by any ``extra_cols``.

    Records have no sensor ID, so it is taken from the request. ``extract_id``, ``page``,
    ``response_id`` and ``position`` record each reading's lineage, and ``ingest_seq``
    combines the last two into a single arrival order.
    """
    return explode_results(
        parsed_df, "extract_id", "page", "sensor_id", *extra_cols
    ).select(
        "extract_id",
        "page",
        "response_id",
        "position",
        F.try_add(
            F.try_multiply("response_id", F.lit(_ENTRIES_PER_RESPONSE)), "position"
        ).alias("ingest_seq"),
        "sensor_id",
        "value",
        F.col("parameter.units").alias("units"),
        F.col("parameter.name").alias("pollutant"),
        parse_instant(F.col("period.datetimeFrom.utc")).alias("datetime_from_utc"),
        F.col("period.datetimeFrom.local").alias("datetime_from_local"),
        parse_instant(F.col("period.datetimeTo.utc")).alias("datetime_to_utc"),
        F.col("period.datetimeTo.local").alias("datetime_to_local"),
        F.col("coverage.percentCoverage").alias("coverage_pct"),
        *extra_cols,
    )


@cache
def _lenient_parse_sql(text: str, kind: str) -> str:
    """Build SQL that parses JSON ``text`` as the DDL type ``kind``, nulling only the values of the wrong type."""

    def build_expr(text: str, kind: DataType, depth: int) -> str:
        lambda_var = f"part_{depth}"
        if isinstance(kind, ArrayType):
            return f"transform(from_json({text}, 'array<string>'), {lambda_var} -> {build_expr(lambda_var, kind.elementType, depth + 1)})"
        if isinstance(kind, StructType):
            string_fields = ", ".join(f"{name}: string" for name in kind.names)
            field_exprs = ", ".join(
                f"'{field.name}', {build_expr(f'{lambda_var}.{field.name}', field.dataType, depth + 1)}"
                for field in kind
            )
            struct_expr = f"transform(array(from_json({text}, 'struct<{string_fields}>')), {lambda_var} -> named_struct({field_exprs}))[0]"
            return f"CASE WHEN startswith({text}, '{{') THEN {struct_expr} END"
        if pattern := NUMBER_PATTERNS.get(kind.simpleString()):
            return f"try_cast(CASE WHEN {text} RLIKE r'{pattern}' THEN {text} END AS {kind.simpleString()})"
        return text

    return build_expr(text, DataType.fromDDL(kind), 0)
