"""Daily and hourly US Air Quality Index (AQI) for PM2.5."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.config import PM25
from airtally.functions.times import SECONDS_PER_HOUR, time_bucket_index
from airtally.operators.arrivals import get_valid_readings
from airtally.operators.summaries import get_valid_days

# 2024 PM2.5 breakpoints: category, low and high concentration in µg/m³, low and high AQI.
AQI_BREAKPOINTS = (
    ("good", 0.0, 9.0, 0, 50),
    ("moderate", 9.1, 35.4, 51, 100),
    ("unhealthy_for_sensitive_groups", 35.5, 55.4, 101, 150),
    ("unhealthy", 55.5, 125.4, 151, 200),
    ("very_unhealthy", 125.5, 225.4, 201, 300),
    ("hazardous", 225.5, 325.4, 301, 500),
)

NOWCAST_HOURS = 12
NOWCAST_MIN_WEIGHT = 0.5

# Floating-point error can leave a mean just below 9.1, which must not be truncated to 9.0.
_FLOAT_TOLERANCE = 5e-7


def with_aqi(df: DataFrame, concentration_col: str) -> DataFrame:
    """Add ``aqi`` and ``category`` columns.

    The concentration is truncated to one decimal place. The highest band has no upper bound.
    """
    tenths, band = F.col("_tenths"), F.lit(None)
    for category, low, high, low_aqi, high_aqi in AQI_BREAKPOINTS:
        low, high = round(low * 10), round(high * 10)
        aqi = F.floor(
            low_aqi + (tenths - low) * float(high_aqi - low_aqi) / (high - low) + 0.5
        )
        band_result = F.struct(
            aqi.try_cast("int").alias("aqi"), F.lit(category).alias("category")
        )
        band = F.when(tenths >= low, band_result).otherwise(band)
    truncated = F.floor(F.col(concentration_col) * 10 + _FLOAT_TOLERANCE)
    return (
        df.withColumn("_tenths", truncated)
        .withColumn("_band", band)
        .select(*df.columns, "_band.*")
    )


def compute_daily_aqi(hourly: DataFrame) -> DataFrame:
    """Compute the AQI for each sensor's valid days."""
    return with_aqi(
        get_valid_days(hourly, PM25).select("sensor_id", "utc_day", "mean_value"),
        "mean_value",
    )


def nowcast(hourly: DataFrame) -> DataFrame:
    """Compute the NowCast and its AQI for each sensor and clock hour.

    An hour is included only if it has a reading and so does at least one of the two preceding hours.

    The NowCast is an exponentially weighted mean of the last twelve hours. The decay factor is their minimum
    value divided by their maximum, with a lower bound of 0.5. It therefore approaches a simple mean when
    concentrations are stable and favours recent hours when they change quickly, as in a smoke event.
    """
    recent = F.col("recent")
    weighted_sum, weight_sum = F.lit(0.0), F.lit(0.0)
    for i in range(NOWCAST_HOURS):
        weighted_sum = weighted_sum * F.col("factor") + F.coalesce(
            recent[i], F.lit(0.0)
        )
        weight_sum = weight_sum * F.col("factor") + recent[i].isNotNull().cast("int")

    has_current, has_lag_1, has_lag_2 = (
        recent[NOWCAST_HOURS - offset].isNotNull() for offset in (1, 2, 3)
    )
    min_max_ratio = F.try_divide(F.array_min(recent), F.array_max(recent))
    nowcasts = (
        _collect_trailing_hours(get_valid_readings(hourly, PM25))
        .filter(has_current & (has_lag_1 | has_lag_2))
        .withColumn("factor", F.greatest(min_max_ratio, F.lit(NOWCAST_MIN_WEIGHT)))
        .select("sensor_id", "hour_start", (weighted_sum / weight_sum).alias("nowcast"))
    )
    return with_aqi(nowcasts, "nowcast")


def _collect_trailing_hours(readings: DataFrame) -> DataFrame:
    """Collect the trailing hourly means for each clock hour into ``recent``, oldest first and null where missing.

    Each day's hours and their lookback period are pivoted into one array, avoiding a sort and a window function.
    """
    hour = F.col("hour")
    day = F.col("day")
    lookback_hours = NOWCAST_HOURS - 1
    means = [
        F.max(F.when(F.col("place") == offset, F.col("value")))
        for offset in range(-lookback_hours, 24)
    ]
    return (
        readings.groupBy(
            "sensor_id",
            time_bucket_index("datetime_from_utc", SECONDS_PER_HOUR).alias("hour"),
        )
        .agg(F.avg("value").alias("value"))
        .withColumn(
            "day",
            F.explode(
                F.sequence(F.floor(hour / 24), F.floor((hour + lookback_hours) / 24))
            ),
        )
        .withColumn("place", hour - 24 * day)
        .repartition("sensor_id", "day")
        .groupBy("sensor_id", "day")
        .agg(F.array(*means).alias("means"))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            "sensor_id",
            F.timestamp_seconds((24 * day + F.col("place")) * SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
            F.slice("means", F.col("place") + 1, NOWCAST_HOURS).alias("recent"),
        )
    )
