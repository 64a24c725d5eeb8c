"""Approximate statistics and sampling for large tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.numbers import is_valid_concentration
from airtally.functions.times import period_labels, utc_day
from airtally.operators.arrivals import has_sensor_hour_key, get_valid_readings
from airtally.operators.ranking import top_n_per_group

# 2**13 HyperLogLog registers give a standard error of about 1.2% in a sketch of at most 8 KB.
SKETCH_BITS = 13

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def estimate_value_quantiles(
    hourly: DataFrame, percentiles: tuple[int, ...] = (50, 90, 98)
) -> DataFrame:
    """Compute approximate percentiles of the stored values for each pollutant and UTC year."""
    quantiles = F.percentile_approx(
        "value", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        hourly.filter(is_valid_concentration(F.col("value")))
        .filter("pollutant is not null and datetime_from_utc is not null")
        .groupBy("pollutant", F.year(utc_day("datetime_from_utc")).alias("utc_year"))
        .agg(
            F.count("*").alias("n_values"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def distinct_hours(hourly: DataFrame) -> DataFrame:
    """Return each sensor's exact row count and approximate number of distinct hours."""
    sketch = F.hll_sketch_agg(F.unix_micros("datetime_from_utc"), SKETCH_BITS)
    by_sensor = hourly.filter(has_sensor_hour_key()).groupBy("sensor_id")
    return by_sensor.agg(
        F.count("*").alias("n_rows"),
        _estimate_distinct_count(sketch).alias("approx_hours"),
    )


def build_daily_sensor_sketches(hourly: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of reporting sensors for each UTC day."""
    by_day = hourly.filter(has_sensor_hour_key()).groupBy(
        utc_day("datetime_from_utc").alias("utc_day")
    )
    return by_day.agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("sensor_id", SKETCH_BITS).alias("sensors"),
    )


def estimate_reporting_sensors(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into row counts and approximate distinct sensors by day, month, year and overall."""
    return (
        daily_sketches.withColumn(
            "period",
            F.explode(period_labels("utc_day", "yyyy-MM-dd", "yyyy-MM", "yyyy")),
        )
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            _estimate_distinct_count(F.hll_union_agg("sensors")).alias(
                "approx_sensors"
            ),
        )
    )


def sample_per_sensor(
    hourly: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of up to ``sample_size`` readings per sensor, numbered in time order.

    The readings with the lowest key hashes are selected, so the sample depends only on the seed and the data
    and is deterministic across task retries.
    """
    readings = get_valid_readings(hourly)
    key_hash = F.xxhash64(F.lit(seed), "sensor_id", "datetime_from_utc")
    sampled = top_n_per_group(
        readings, ["sensor_id"], [key_hash, "datetime_from_utc"], sample_size
    )
    reading_counts = readings.groupBy("sensor_id").agg(
        F.count("*").alias("n_available")
    )
    return (
        sampled.withColumn(
            "pick",
            F.row_number().over(
                Window.partitionBy("sensor_id").orderBy("datetime_from_utc")
            ),
        )
        .join(reading_counts, "sensor_id")
        .select("sensor_id", "pick", "n_available", "datetime_from_utc", "value")
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independent of duplicates and row order.

    An unmerged sketch uses an order-dependent estimator, so the sketch is first unioned with itself.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
