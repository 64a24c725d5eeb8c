"""Row counts, previews and column profiles for a readings table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.numbers import total
from airtally.operators.arrivals import union_by_name
from airtally.operators.ranking import top, with_global_row_number


def count_records(hourly: DataFrame) -> DataFrame:
    """Count rows per ``sensor_id``. Rows with a null sensor ID form their own group."""
    return hourly.groupBy("sensor_id").agg(F.count("*").alias("count_records"))


def count_records_per_sensor(hourly: DataFrame) -> DataFrame:
    """Return labelled row counts per sensor for the records chart, numbered in sensor ID order."""
    counts = count_records(hourly.filter(F.col("sensor_id").isNotNull()))
    labelled = counts.select(
        "sensor_id", F.col("sensor_id").cast("string").alias("label"), "count_records"
    )
    return with_global_row_number(labelled, ["sensor_id"])


def top_sensors(hourly: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` sensors with the most rows, breaking ties by lowest sensor ID."""
    return top(
        count_records(hourly),
        [F.desc("count_records"), F.asc_nulls_last("sensor_id")],
        n,
    )


def preview(hourly: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows in ingestion order.

    The cutoff is computed from ``ingest_seq`` alone, so other columns are read only where that filter matches.
    """
    (cutoff_seq,) = (
        hourly.select("ingest_seq")
        .orderBy("ingest_seq")
        .limit(n)
        .agg(F.max("ingest_seq"))
        .first()
    )
    return (
        hourly.filter(F.col("ingest_seq") <= F.lit(cutoff_seq))
        .orderBy("ingest_seq")
        .limit(n)
    )


def describe_columns(table: DataFrame) -> DataFrame:
    """Return each column's ``position``, name, data type and non-null count."""
    column_stats = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("column_type"),
            F.count(name).alias("n_values"),
        )
        for position, (name, dtype) in enumerate(table.dtypes, 1)
    ]
    return table.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def profile_table(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the table's shape and the missing and distinct value counts for each of ``columns``.

    Each column is scanned and aggregated separately, because multiple distinct counts in one aggregation would
    make Spark expand every row once per column.
    """
    dtypes = dict(table.dtypes)

    def profile_column(name: str) -> DataFrame:
        value = (
            F.nanvl(name, F.lit(None))
            if dtypes[name] in ("double", "float")
            else F.col(name)
        )
        frequencies = table.groupBy(value.alias("value")).count()
        return frequencies.agg(
            F.lit(name).alias("column_name"),
            total("count").alias("n_rows"),
            F.lit(len(dtypes)).alias("n_columns"),
            total(F.when(F.col("value").isNull(), F.col("count"))).alias("n_missing"),
            F.count("value").alias("n_distinct"),
        )

    return union_by_name(*map(profile_column, columns))
