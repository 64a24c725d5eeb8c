"""Time-based aggregations of each sensor's readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.config import MIN_READINGS_PER_DAY, PM25, PM25_LIMIT
from airtally.functions.numbers import exceeds_limit
from airtally.functions.times import (
    SECONDS_PER_DAY,
    utc_day,
    utc_month_start,
    written_time,
)
from airtally.operators.arrivals import get_valid_readings
from airtally.operators.series import with_trailing_sums


def summarise_days(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the count, mean, min and max per sensor and UTC day, plus any additional ``aggregates``."""
    return readings.groupBy(
        "sensor_id", utc_day("datetime_from_utc").alias("utc_day")
    ).agg(
        F.count("*").alias("n_readings"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *aggregates,
    )


def daily_summary(hourly: DataFrame, pollutant: str | None = None) -> DataFrame:
    """Aggregate valid readings by sensor and UTC day.

    The output has at most 366 rows per sensor per year, regardless of input size. Downstream steps rely on this
    bound to fit a sensor's days in a single window partition or array.
    """
    return summarise_days(get_valid_readings(hourly, pollutant))


def summarise_months(hourly: DataFrame, pollutant: str = PM25) -> DataFrame:
    """Compute the count, mean and max of valid readings per sensor and UTC month."""
    return (
        get_valid_readings(hourly, pollutant)
        .groupBy("sensor_id", utc_month_start("datetime_from_utc").alias("month_start"))
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
    )


def get_valid_days(hourly: DataFrame, pollutant: str = PM25) -> DataFrame:
    """Return the daily summary rows with at least ``MIN_READINGS_PER_DAY`` readings."""
    return daily_summary(hourly, pollutant).filter(
        F.col("n_readings") >= MIN_READINGS_PER_DAY
    )


def get_readings_with_local_time(hourly: DataFrame, pollutant: str = PM25) -> DataFrame:
    """Return the valid readings with a non-null ``local_time``, parsed without time zone conversion."""
    readings = get_valid_readings(
        hourly, pollutant, local_time=written_time(F.col("datetime_from_local"))
    )
    return readings.filter(F.col("local_time").isNotNull())


def compute_diurnal_profile(hourly: DataFrame, pollutant: str = PM25) -> DataFrame:
    """Compute each sensor's mean by local hour, separately for weekdays and weekends."""
    is_weekend = F.weekday(F.col("local_time").cast("date")) >= 5
    return (
        get_readings_with_local_time(hourly, pollutant)
        .groupBy(
            "sensor_id",
            is_weekend.alias("weekend"),
            F.hour("local_time").alias("local_hour"),
        )
        .agg(F.count("*").alias("n_readings"), F.avg("value").alias("mean_value"))
    )


def compute_rolling_24h_mean(hourly: DataFrame, pollutant: str = PM25) -> DataFrame:
    """Compute the trailing 24-hour mean at each reading, or null if the window has too few readings."""
    readings = get_valid_readings(hourly, pollutant)
    sums = with_trailing_sums(
        readings,
        ["sensor_id"],
        "datetime_from_utc",
        SECONDS_PER_DAY,
        n_readings=F.lit(1),
        total=F.col("value"),
    )
    mean = F.when(
        F.col("n_readings") >= MIN_READINGS_PER_DAY,
        F.col("total") / F.col("n_readings"),
    )
    return sums.select(*readings.columns, "n_readings", mean.alias("mean_24h"))


def summarise_years(
    hourly: DataFrame, pollutant: str = PM25, limit: float = PM25_LIMIT
) -> DataFrame:
    """Aggregate valid daily means per sensor and year: mean, nearest-rank 98th percentile and days above ``limit``."""
    yearly = (
        get_valid_days(hourly, pollutant)
        .groupBy("sensor_id", F.year("utc_day").alias("utc_year"))
        .agg(
            F.count("*").alias("n_days"),
            F.avg("mean_value").alias("annual_mean"),
            F.sort_array(F.collect_list("mean_value")).alias("means"),
            F.count_if(exceeds_limit("mean_value", limit)).alias("n_days_over"),
        )
    )
    p98 = F.element_at("means", F.ceil(98 * F.col("n_days") / 100).cast("int"))
    return yearly.select(
        "sensor_id",
        "utc_year",
        "n_days",
        "annual_mean",
        p98.alias("p98"),
        "n_days_over",
    )


def find_pollution_episodes(
    hourly: DataFrame, pollutant: str = PM25, limit: float = PM25_LIMIT
) -> DataFrame:
    """Find each sensor's runs of consecutive valid days with a mean above ``limit``."""
    row_number = F.row_number().over(Window.partitionBy("sensor_id").orderBy("utc_day"))
    return (
        get_valid_days(hourly, pollutant)
        .filter(exceeds_limit("mean_value", limit))
        .withColumn("episode", F.unix_date("utc_day") - row_number)
        .groupBy("sensor_id", "episode")
        .agg(
            F.min("utc_day").alias("first_day"),
            F.max("utc_day").alias("last_day"),
            F.count("*").alias("n_days"),
            F.max("mean_value").alias("peak_mean"),
        )
        .drop("episode")
    )


def summarise_units(readings: DataFrame) -> DataFrame:
    """Compute the row count and time range per sensor, pollutant and raw ``units`` string."""
    return readings.groupBy("sensor_id", "pollutant", "units").agg(
        F.count("*").alias("n_rows"), *time_range_aggregates()
    )


def time_range_aggregates() -> list[Column]:
    """Return aggregate expressions for the earliest and latest start time, as ``first_utc`` and ``last_utc``."""
    return [
        F.min("datetime_from_utc").alias("first_utc"),
        F.max("datetime_from_utc").alias("last_utc"),
    ]
