"""Validation and type inference for CSV files loaded as ``file_name``, ``line_no`` and ``line`` rows.

Column order and count vary between files, so each line is parsed using its own file's header.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.balance import broadcast_if_small
from airtally.functions.csv_text import parse_field, split_fields
from airtally.schemas import READING_COLUMNS, READING_TYPES

EMPTY = "empty"
BAD_SHAPE = "bad_shape"
BAD_TYPE = "bad_type"
GOOD = "good"

# Bit flags for the candidate types, in priority order. A column gets the first type that all its values parse as.
_TYPE_BITS = {"bigint": 1, "double": 2, "timestamp": 4}


def headers(lines: DataFrame) -> DataFrame:
    """Return the column ``names`` of each file that has a header."""
    header_lines = lines.filter((F.col("line_no") == 1) & (F.col("line") != ""))
    return header_lines.select("file_name", split_fields(F.col("line")).alias("names"))


def validate_lines(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Parse each line using its file's header, adding the nine reading columns and a validation ``outcome``.

    The outcome is the first that applies: ``empty``; ``bad_shape`` if the file has no header or the field
    count differs from it; ``bad_type`` if a field cannot be parsed as its column's type; otherwise ``good``.
    """
    field_indices = {
        f"_{name}": F.array_position("names", name).cast("int") - 1
        for name in READING_COLUMNS
    }
    parsed_lines = _with_parsed_fields(lines, file_headers.withColumns(field_indices))

    raw_values = {
        f"_{name}": F.nullif(F.get("fields", f"_{name}"), F.lit(""))
        for name in READING_COLUMNS
    }
    typed = F.struct(
        *(
            parse_field(F.col(f"_{name}"), dtype).alias(name)
            for name, dtype in READING_TYPES.items()
        )
    )
    has_bad_type = reduce(
        or_,
        (
            F.col(f"_{name}").isNotNull() & F.col(name).isNull()
            for name in READING_COLUMNS
        ),
    )
    outcome = (
        F.when(F.col("line") == "", EMPTY)
        .when(~_matches_header_width(), BAD_SHAPE)
        .when(has_bad_type, BAD_TYPE)
    )
    return (
        parsed_lines.withColumns(raw_values)
        .select("*", F.inline(F.array(typed)))
        .select(
            *lines.columns, *READING_COLUMNS, outcome.otherwise(GOOD).alias("outcome")
        )
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the standard header and count its lines by validation outcome."""
    outcomes = (EMPTY, BAD_SHAPE, BAD_TYPE, GOOD)
    counts = (
        validate_lines(lines.filter("line_no != 1"), headers(lines))
        .select("file_name", "outcome")
        .unionByName(
            lines.filter("line_no = 1").select("file_name"), allowMissingColumns=True
        )
        .groupBy("file_name")
        .agg(
            *(
                F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
                for outcome in outcomes
            )
        )
    )
    expected_header = F.lit(list(READING_COLUMNS))
    return counts.join(headers(lines), "file_name", "left").select(
        "file_name",
        F.array_size(
            F.coalesce(F.array_except(expected_header, "names"), expected_header)
        ).alias("n_missing_columns"),
        F.equal_null("names", expected_header).alias("standard_header"),
        *(f"n_{outcome}" for outcome in outcomes),
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all of their values. Columns named ``*_local`` remain strings."""
    file_headers = headers(lines)
    keep_as_string = F.transform("names", lambda name: name.endswith("_local"))
    type_mask = F.when(F.get("stays_text", "index"), 0).otherwise(
        _compatible_type_mask(F.col("text"))
    )
    column_stats = (
        _with_parsed_fields(
            lines.filter("line_no != 1"),
            file_headers.withColumn("stays_text", keep_as_string),
        )
        .filter(_matches_header_width())
        .select(
            "file_name", "stays_text", F.posexplode("fields").alias("index", "text")
        )
        .filter(F.col("text") != "")
        .groupBy("file_name", "index")
        .agg(F.count("*").alias("n_values"), F.bit_and(type_mask).alias("fitting"))
    )
    candidate_types = (
        F.when(F.col("fitting").bitwiseAND(bit) > 0, dtype)
        for dtype, bit in _TYPE_BITS.items()
    )
    columns = file_headers.select(
        "file_name", F.posexplode("names").alias("index", "column_name")
    )
    return columns.join(column_stats, ["file_name", "index"], "left").select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        "column_name",
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        F.coalesce(*candidate_types, F.lit("string")).alias("detected_type"),
    )


def _with_parsed_fields(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Split each line into ``fields`` and join its file's header metadata."""
    layouts = broadcast_if_small(
        file_headers.withColumn("width", F.array_size("names")).drop("names"),
        row_weight=10,
    )
    # The generator blocks predicate pushdown, so downstream filters do not split the line again.
    fields = F.explode(F.array(split_fields(F.col("line"))))
    return lines.join(layouts, "file_name", "left").withColumn("fields", fields)


def _matches_header_width() -> Column:
    return F.equal_null(F.array_size("fields"), "width")


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types that a field can be parsed as.

    Only timestamps contain a colon, so checking for one first avoids most parse attempts.
    """

    def type_bit(dtype: str) -> Column:
        return F.nvl2(parse_field(text, dtype), F.lit(_TYPE_BITS[dtype]), F.lit(0))

    return (
        F.when(text.contains(":"), type_bit("timestamp"))
        .when(type_bit("double") > 0, type_bit("bigint") + _TYPE_BITS["double"])
        .otherwise(0)
    )
