"""Read and write readings as UTF-8 CSV files with a header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from airtally import schemas
from airtally.balance import broadcast_if_small

# Quoted fields may contain line breaks, so files are not splittable. This limit keeps them near 120 MB.
ROWS_PER_FILE = 1_000_000

# Escape quotes by doubling them, as other CSV tools expect; Spark's default is a backslash.
_COMMON_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "timeZone": "UTC",
}
_WRITE_OPTIONS = _COMMON_OPTIONS | {
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "maxRecordsPerFile": str(ROWS_PER_FILE),
}
_STRICT_OPTIONS = {"enforceSchema": "false", "mode": "FAILFAST"}
_READ_OPTIONS = (
    _COMMON_OPTIONS | _STRICT_OPTIONS | {"lineSep": "\n", "multiLine": "true"}
)


def write_readings_csv(
    df: DataFrame, base_dir: str, per_extract: bool = False, order: Sequence[str] = ()
) -> None:
    """Write the nine reading columns to ``<base_dir>/readings``, overwriting any existing output.

    With ``per_extract``, the output is partitioned by ``extract_id``. With ``order``, duplicates of a
    sensor-hour are written in that order, by file name and line. Strings round-trip unchanged, except
    that empty strings are read back as null.
    """
    partition_cols = ["extract_id"] if per_extract else []
    if order:
        # Rows with a null timestamp are not duplicates of each other, so salt them to avoid skew.
        salt = F.when(F.col("datetime_from_utc").isNull(), F.xxhash64(*order))
        df = df.repartition(*schemas.READING_KEY, salt).sortWithinPartitions(
            *partition_cols, *order
        )
    writer = df.select(*schemas.READING_COLUMNS, *partition_cols).write.options(
        **_WRITE_OPTIONS
    )
    writer.partitionBy(*partition_cols).mode("overwrite").csv(f"{base_dir}/readings")


def read_readings_csv(
    spark: SparkSession, base_dir: str, per_extract: bool = False
) -> DataFrame:
    """Read the output of ``write_readings_csv``. Fails on a mismatched header or a malformed line."""
    reader = spark.read.options(**_READ_OPTIONS)
    if not per_extract:
        return reader.schema(schemas.READINGS).csv(f"{base_dir}/readings")
    readings_df = reader.schema(f"{schemas.READINGS}, extract_id string").csv(
        f"{base_dir}/readings"
    )
    return readings_df.select("extract_id", *schemas.READING_COLUMNS)


def with_ingest_seq(scan_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``ingest_seq`` to a file scan, numbering rows by file name and then by position in the file."""
    return with_line_numbers(
        scratch.snapshot(scan_df.select("*", *_source_position_columns()))
    )


def read_csv_inferred(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files that share an unknown schema, inferring the column types from all values.

    Columns named ``*_local`` stay strings: as timestamps, they would just duplicate their UTC counterparts.
    Integers are widened to 64 bits to leave room for later loads. ``multi_line`` allows line breaks in quoted
    fields, but makes large files unsplittable.
    """

    def adjust_field_type(field: StructField) -> StructField:
        if field.name.endswith("_local"):
            return StructField(field.name, StringType())
        return (
            StructField(field.name, LongType())
            if field.dataType == IntegerType()
            else field
        )

    options = (
        _COMMON_OPTIONS
        | _STRICT_OPTIONS
        | {"recursiveFileLookup": "true", "multiLine": str(multi_line)}
    )
    inferred_schema = spark.read.options(**options, inferSchema="true").csv(path).schema
    return (
        spark.read.options(**options)
        .schema(StructType([adjust_field_type(field) for field in inferred_schema]))
        .csv(path)
    )


def read_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read every file under ``base_dir`` as ``file_name``, ``block``, ``ingest_seq`` and ``line``.

    Large files are split into several blocks. ``ingest_seq`` is unique, and consecutive within a block.
    """
    lines_df = spark.read.options(recursiveFileLookup="true", lineSep="\n").text(
        base_dir
    )
    return lines_df.select(
        *_source_position_columns(), F.rtrim("value", F.lit("\r")).alias("line")
    )


def get_first_lines(lines_df: DataFrame) -> DataFrame:
    """Return the first line of each file, with a ``line_no`` of 1."""
    by_file = lines_df.filter(F.col("block") == 0).groupBy("file_name")
    return by_file.agg(
        F.lit(1).alias("line_no"), F.min_by("line", "ingest_seq").alias("line")
    )


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a per-file ``line_no`` and renumber ``ingest_seq`` globally by file name and line number.

    Only the per-block line counts are sorted, one row per input split. ``lines_df`` must be materialized,
    because a second scan of the files may produce different splits.
    """
    decoded_path = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    offsets = {
        "in_file": F.sum("n_lines").over(
            Window.partitionBy("file_name").orderBy("block")
        )
        - F.col("last_seq"),
        "overall": F.sum("n_lines").over(Window.orderBy("path", "block"))
        - F.col("last_seq"),
    }
    block_offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(
            decoded_path.alias("path"),
            F.count("*").alias("n_lines"),
            F.max("ingest_seq").alias("last_seq"),
        )
        .withColumns(offsets)
        .drop("n_lines", "last_seq")
    )
    joined_df = lines_df.join(
        broadcast_if_small(block_offsets_df, row_weight=20), ["file_name", "block"]
    )
    seq_cols = {
        name: F.col("ingest_seq") + F.col(offset)
        for name, offset in zip(("line_no", "ingest_seq"), offsets)
    }
    return joined_df.withColumns(seq_cols | {"file_name": F.col("path")}).drop(
        "block", "path", *offsets
    )


def _source_position_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("ingest_seq"),
    ]
