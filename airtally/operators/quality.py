"""Data quality checks, anomaly detection and gap filling for sensor readings."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtally.balance import broadcast_if_small, apply_by_group_size
from airtally.functions.numbers import (
    exceeds_limit,
    finite_or_null,
    is_valid_concentration,
)
from airtally.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    add_seconds,
    parse_instant,
    seconds_between,
    time_bucket_index,
    utc_day,
    utc_month_start,
)
from airtally.operators.arrivals import has_sensor_hour_key, get_valid_readings
from airtally.operators.ranking import exact_median
from airtally.operators.series import merge_intervals, with_range_window_columns
from airtally.scratch import checkpoint

MIN_COVERAGE_PCT = 75.0


def with_reject_reason(
    hourly: DataFrame, min_coverage: float = MIN_COVERAGE_PCT
) -> DataFrame:
    """Add ``reject_reason``: the first failed check, or null for a valid row. Non-finite numbers become null."""
    value = F.col("value")
    coverage = F.col("coverage_pct")
    reason = (
        F.when(~has_sensor_hour_key(), "null_key")
        .when(finite_or_null(value).isNull(), "null_value")
        .when(value < 0, "negative_value")
        .when(coverage < min_coverage, "low_coverage")
    )
    return hourly.withColumn("reject_reason", reason).withColumns(
        {"value": finite_or_null(value), "coverage_pct": finite_or_null(coverage)}
    )


def find_invalid_timestamps(hourly: DataFrame) -> DataFrame:
    """Return rows with a missing timestamp, a period other than one hour, or mismatched UTC and local times."""

    def has_local_mismatch(bound: str) -> Column:
        utc = F.col(f"datetime_{bound}_utc")
        local = F.col(f"datetime_{bound}_local")
        return (
            utc.isNotNull() & local.isNotNull() & ~utc.eqNullSafe(parse_instant(local))
        )

    time_cols = [
        F.col(f"datetime_{bound}_{zone}")
        for bound in ("from", "to")
        for zone in ("utc", "local")
    ]
    has_invalid_duration = (
        seconds_between("datetime_from_utc", "datetime_to_utc") != SECONDS_PER_HOUR
    )
    return hourly.select(
        "ingest_seq",
        "sensor_id",
        reduce(or_, (time_col.isNull() for time_col in time_cols)).alias(
            "missing_time"
        ),
        F.coalesce(has_invalid_duration, F.lit(False)).alias("bad_period"),
        (has_local_mismatch("from") | has_local_mismatch("to")).alias("local_mismatch"),
    ).filter("missing_time or bad_period or local_mismatch")


def compute_arrival_delays(measurements: DataFrame) -> DataFrame:
    """Summarise the delay from period end to arrival for raw measurements, by UTC day received.

    This indicates how long late-arriving data can still change an hourly mean.
    """
    delay = seconds_between("datetime_to_utc", "received_at")
    return (
        measurements.filter(F.col("datetime_to_utc").isNotNull())
        .groupBy(utc_day("received_at").alias("utc_day"))
        .agg(
            F.count("*").alias("n_measurements"),
            F.count_if(delay < 0).alias("n_early"),
            F.count_if(delay > SECONDS_PER_HOUR).alias("n_over_hour"),
            F.count_if(delay > SECONDS_PER_DAY).alias("n_over_day"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def compare_with_raw(hourly: DataFrame, measurements: DataFrame) -> DataFrame:
    """Reconcile valid readings with the raw measurements in their hour, returning the count, mean and difference.

    Readings without measurements are omitted, and measurements are deduplicated to the latest received. Only
    readings in the measurements' time range are scanned. The join key is sensor and clock hour, which spreads
    a high-volume sensor across many tasks.
    """
    start = F.col("datetime_from_utc")
    measured_at = F.col("taken")
    valid_measurements = measurements.filter(
        has_sensor_hour_key() & is_valid_concentration(F.col("value"))
    )
    latest_value = F.max(F.struct("received_at", "value"))["value"].alias("raw")
    deduplicated = (
        valid_measurements.groupBy("sensor_id", start.alias("taken"))
        .agg(latest_value)
        .withColumn("hour", time_bucket_index(measured_at, SECONDS_PER_HOUR))
    )

    time_bounds = valid_measurements.agg(
        F.unix_micros(F.min(start)), F.unix_micros(F.max(start))
    ).first()
    min_time, max_time = (
        F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in time_bounds
    )
    hour_buckets = F.sequence(
        time_bucket_index(start, SECONDS_PER_HOUR),
        time_bucket_index(add_seconds(start, SECONDS_PER_HOUR), SECONDS_PER_HOUR),
    )
    return (
        get_valid_readings(
            hourly.filter(
                start.between(add_seconds(min_time, -SECONDS_PER_HOUR), max_time)
            )
        )
        .withColumn("hour", F.explode(hour_buckets))
        .filter(F.timestamp_seconds((F.col("hour") - 1) * SECONDS_PER_HOUR) < start)
        .join(deduplicated, ["sensor_id", "hour"])
        .filter(
            (start <= measured_at)
            & (measured_at < add_seconds(start, SECONDS_PER_HOUR))
        )
        .groupBy("sensor_id", "datetime_from_utc", "value")
        .agg(F.count("*").alias("n_measurements"), F.avg("raw").alias("raw_mean"))
        .withColumn("difference", F.col("value") - F.col("raw_mean"))
    )


def fill_short_gaps(hourly: DataFrame, max_missing_hours: int = 3) -> DataFrame:
    """Return valid readings plus linearly interpolated rows, flagged as ``filled``, for short whole-hour gaps."""
    elapsed_hours = F.col("hours_since_previous")
    hours_back = F.col("back")
    n_missing = F.when(
        (elapsed_hours == F.floor(elapsed_hours))
        & (elapsed_hours <= max_missing_hours + 1),
        elapsed_hours.cast("int") - 1,
    )
    interpolated = (
        F.col("previous_value")
        + (F.col("value") - F.col("previous_value"))
        * (elapsed_hours - hours_back)
        / elapsed_hours
    )
    return (
        _with_previous_reading(hourly, max_missing_hours + 1)
        .withColumn(
            "back", F.explode(F.sequence(F.lit(0), F.coalesce(n_missing, F.lit(0))))
        )
        .select(
            "sensor_id",
            add_seconds("datetime_from_utc", -hours_back * SECONDS_PER_HOUR).alias(
                "datetime_from_utc"
            ),
            F.when(hours_back > 0, interpolated)
            .otherwise(F.col("value"))
            .alias("value"),
            (hours_back > 0).alias("filled"),
        )
    )


def detect_flatlines(hourly: DataFrame, min_hours: int = 6) -> DataFrame:
    """Return intervals where a sensor reports an identical value for at least ``min_hours`` hours (minimum two)."""
    repeated_readings = _with_previous_reading(hourly, 1).filter(
        "hours_since_previous = 1 and value = previous_value"
    )
    intervals = repeated_readings.select(
        "sensor_id",
        "value",
        F.col("previous_utc").alias("start"),
        F.col("datetime_from_utc").alias("end"),
        F.lit(1).alias("weight"),
    )
    flatlines = merge_intervals(intervals, ["sensor_id", "value"]).select(
        "sensor_id",
        F.col("start").alias("first_utc"),
        F.col("end").alias("last_utc"),
        (F.col("weight") + 1).alias("n_hours"),
        "value",
    )
    return flatlines.filter(F.col("n_hours") >= min_hours)


def detect_spikes(
    hourly: DataFrame, max_score: float = 10.0, min_readings: int = 24
) -> DataFrame:
    """Return readings more than ``max_score`` median absolute deviations (MAD) from their sensor's monthly median."""
    readings = _with_month(hourly.filter(has_sensor_hour_key()))
    return (
        apply_by_group_size(
            readings,
            ["sensor_id", "month"],
            _with_monthly_mad_by_window,
            _with_monthly_mad_by_sort,
        )
        .withColumn("score", F.try_divide("distance", "month_mad"))
        .filter(
            (F.col("n_readings") >= min_readings) & exceeds_limit("score", max_score)
        )
        .select(
            "sensor_id",
            "datetime_from_utc",
            "value",
            "month_median",
            "month_mad",
            "score",
        )
    )


def _with_monthly_mad_by_window(hourly: DataFrame) -> DataFrame:
    """Add the monthly count, median and MAD using a window. Each sensor-month must fit in one task."""
    month_window = Window.partitionBy("sensor_id", "month")
    return (
        _with_month(get_valid_readings(hourly))
        .withColumns(
            {
                "month_median": F.median("value").over(month_window),
                "n_readings": F.count("*").over(month_window),
            }
        )
        .withColumn("distance", F.abs(F.col("value") - F.col("month_median")))
        .withColumn("month_mad", F.median("distance").over(month_window))
    )


def _with_monthly_mad_by_sort(hourly: DataFrame) -> DataFrame:
    """Add the monthly count, median and MAD using a distributed sort, for sensor-months too large for one task."""
    keys = ["sensor_id", "month"]
    readings = checkpoint(_with_month(get_valid_readings(hourly)))
    counts = readings.groupBy(*keys).agg(F.count("*").alias("n_readings"))
    medians = broadcast_if_small(
        exact_median(readings, keys, "value", "month_median").join(counts, keys)
    )
    deviations = readings.join(medians, keys).withColumn(
        "distance", F.abs(F.col("value") - F.col("month_median"))
    )
    return deviations.join(
        broadcast_if_small(exact_median(deviations, keys, "distance", "month_mad")),
        keys,
    )


def _with_month(readings: DataFrame) -> DataFrame:
    return readings.withColumn("month", utc_month_start("datetime_from_utc"))


def _with_previous_reading(hourly: DataFrame, lookback_hours: int) -> DataFrame:
    """Add the previous valid reading's time and value, which may be null if it is over ``lookback_hours`` older."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_utc": F.lag("datetime_from_utc").over(window),
            "previous_value": F.lag("value").over(window),
        }

    lagged = with_range_window_columns(
        get_valid_readings(hourly),
        ["sensor_id"],
        "datetime_from_utc",
        lookback_hours * SECONDS_PER_HOUR,
        build_lag_columns,
    )
    return lagged.withColumn(
        "hours_since_previous",
        seconds_between("previous_utc", "datetime_from_utc") / SECONDS_PER_HOUR,
    )
