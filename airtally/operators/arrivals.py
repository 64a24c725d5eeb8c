"""Deduplication of readings by key.

Refetching a time range produces duplicate sensor-hours, sometimes with revised values. Every deduplication here
reduces map-side, so each task shuffles one row per key regardless of how many duplicates it holds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.numbers import finite_or_null, is_valid_concentration
from airtally.functions.times import SECONDS_PER_HOUR, add_seconds, time_bucket_index
from airtally.operators.ranking import top_n_per_group
from airtally.schemas import READING_KEY

_DEDUPLICATED_MARKER = "_known_unique"

# Larger buckets give little extra benefit and increase the aggregation cost per input row.
_HOURS_PER_BUCKET = 6


def has_sensor_hour_key() -> Column:
    """Return a predicate for rows with a non-null sensor ID and start time."""
    return F.col("sensor_id").isNotNull() & F.col("datetime_from_utc").isNotNull()


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs_with_columns = [df for df in dfs if df.columns] or [dfs[0].limit(0)]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs_with_columns
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return top_n_per_group(df, key_cols, order_by, 1, "_rank").drop("_rank")


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return first_per_key(df, key_cols, [F.desc(name) for name in order_by])


def deduplicate_by_first_arrival(
    df: DataFrame, order_by: Sequence[str] = ("ingest_seq",)
) -> DataFrame:
    """Keep the first ingested row for each sensor-hour. Rows with a null key are dropped."""
    return first_per_key(df.filter(has_sensor_hour_key()), READING_KEY, order_by)


def repartition_by_time_range(df: DataFrame) -> DataFrame:
    """Range-partition readings by time into similarly sized partitions, so a large month spans many tasks.

    This single shuffle serves both deduplication and a write partitioned by month. It runs before deduplication,
    so every duplicate is shuffled. It is best suited to a full table, where most keys are unique.
    """
    return df.repartitionByRange("datetime_from_utc", "sensor_id")


def aggregate_by_sensor_hour(
    df: DataFrame, build_aggregates: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Aggregate the rows of each sensor-hour. Rows with a null key are dropped.

    Most keys are unique, so a plain ``groupBy`` would hash and shuffle a row for nearly every reading. Bucketing
    a sensor's consecutive hours into one aggregate row roughly halves the runtime.

    ``build_aggregates`` takes a predicate that selects one hour's rows and returns numeric aggregates over only
    those rows. Empty hours in a bucket are also emitted, with aggregates over zero rows, and the caller must
    filter them out.
    """
    hour_offset = F.col("_place")
    hour_structs = [
        F.struct(
            *(
                agg_expr.alias(name)
                for name, agg_expr in build_aggregates(hour_offset == hour).items()
            )
        )
        for hour in range(_HOURS_PER_BUCKET)
    ]
    return (
        df.filter(has_sensor_hour_key())
        .withColumn(
            "_place",
            F.pmod(
                time_bucket_index("datetime_from_utc", SECONDS_PER_HOUR),
                _HOURS_PER_BUCKET,
            ),
        )
        .groupBy(
            "sensor_id",
            add_seconds("datetime_from_utc", -hour_offset * SECONDS_PER_HOUR).alias(
                "_start"
            ),
        )
        .agg(F.array(*hour_structs).alias("_hours"))
        .select("sensor_id", "_start", F.posexplode("_hours").alias("_place", "_hour"))
        .select(
            "sensor_id",
            add_seconds("_start", hour_offset * SECONDS_PER_HOUR).alias(
                "datetime_from_utc"
            ),
            "_hour.*",
        )
    )


def mark_deduplicated(hourly: DataFrame) -> DataFrame:
    """Mark the data as unique per sensor-hour, so downstream analyses can skip their largest shuffle.

    Uniqueness is not checked. It holds for a compacted table that has since only been pushed to or merged into.
    """
    return hourly.withColumn(_DEDUPLICATED_MARKER, F.lit(True))


def get_valid_readings(
    hourly: DataFrame, pollutant: str | None = None, **extra_cols: Column
) -> DataFrame:
    """Return valid, deduplicated readings as ``sensor_id``, ``datetime_from_utc``, ``value`` and ``extra_cols``.

    A sensor-hour is valid if its first ingested row has a finite, non-negative value and matches ``pollutant``,
    when given. A later duplicate never replaces an invalid first row. Rows are validated before the shuffle, so
    only numeric data is shuffled. Keep ``extra_cols`` numeric too, or Spark falls back to sort-based aggregation.
    """
    is_valid = is_valid_concentration(F.col("value"))
    if pollutant:
        is_valid &= F.col("pollutant") == pollutant
    columns = {
        name: F.when(is_valid, column)
        for name, column in {"value": F.col("value"), **extra_cols}.items()
    }
    if _DEDUPLICATED_MARKER in hourly.columns:
        return (
            hourly.filter(has_sensor_hour_key() & is_valid)
            .withColumns(extra_cols)
            .select(*READING_KEY, *columns)
        )

    def select_first_arrival(in_hour: Column) -> dict[str, Column]:
        return {
            name: F.min_by(name, F.when(in_hour, F.col("ingest_seq")))
            for name in columns
        }

    return aggregate_by_sensor_hour(
        hourly.withColumns(columns), select_first_arrival
    ).filter(F.col("value").isNotNull())


def duplicate_report(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Report duplicate sensor-hours in the union of stored and staged rows, and flag conflicting values."""
    is_stored = F.col("is_stored")
    value = F.col("value")

    def build_duplicate_stats(in_hour: Column) -> dict[str, Column]:
        return {
            "n_stored": F.count_if(in_hour & is_stored),
            "n_staged": F.count_if(in_hour & ~is_stored),
            "min_value": F.min(F.when(in_hour, value)),
            "max_value": F.max(F.when(in_hour, value)),
        }

    combined = union_by_name(
        stored.withColumn("is_stored", F.lit(True)),
        staged.withColumn("is_stored", F.lit(False)),
    )
    return (
        aggregate_by_sensor_hour(
            combined.withColumn("value", finite_or_null(value)), build_duplicate_stats
        )
        .filter(F.col("n_stored") + F.col("n_staged") > 1)
        .withColumn("conflicting", ~F.equal_null("min_value", "max_value"))
    )
