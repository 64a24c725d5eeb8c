"""Per-sensor forecasts based on each sensor's own history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtally.balance import apply_by_group_size
from airtally.config import PM25
from airtally.functions.numbers import round_for_comparison
from airtally.functions.times import utc_hour_of_day, utc_month_start
from airtally.models.trends import collect_daily_series
from airtally.operators.arrivals import has_sensor_hour_key, get_valid_readings
from airtally.operators.series import with_row_window_columns

HISTORY_READINGS = 7
SMOOTHING_WEIGHTS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def hourly_forecast(
    hourly: DataFrame, pollutant: str = PM25, depth: int = HISTORY_READINGS
) -> DataFrame:
    """Forecast each reading as the mean of the sensor's previous ``depth`` readings at that hour of the day."""
    forecasts = _with_same_hour_history(hourly, pollutant, depth)
    return forecasts.select(
        "sensor_id", "datetime_from_utc", "value", "n_used", "forecast"
    )


def backtest(
    hourly: DataFrame, pollutant: str = PM25, depth: int = HISTORY_READINGS
) -> DataFrame:
    """Evaluate the hourly forecast per sensor and month against a naive baseline, the last value at that hour."""
    error = F.col("forecast") - F.col("value")
    return (
        _with_same_hour_history(hourly, pollutant, depth)
        .filter(F.col("n_used") == depth)
        .groupBy("sensor_id", utc_month_start("datetime_from_utc").alias("month_start"))
        .agg(
            F.count("*").alias("n_scored"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(F.col("latest") - F.col("value"))).alias("naive_mae"),
        )
    )


def forecast_exponential_smoothing(
    hourly: DataFrame,
    pollutant: str = PM25,
    weights: tuple[float, ...] = SMOOTHING_WEIGHTS,
    min_days: int = 3,
) -> DataFrame:
    """Forecast each sensor's next daily mean by exponential smoothing, using the weight with the lowest past error."""
    daily_means = F.col("series.mean_value")

    def evaluate_alpha(alpha: Column) -> Column:
        def make_state(level: Column, sum_squared_errors: Column) -> Column:
            return F.struct(level.alias("level"), sum_squared_errors.alias("squares"))

        def update_state(state: Column, mean: Column) -> Column:
            error = mean - state["level"]
            return make_state(
                state["level"] + alpha * error, state["squares"] + error * error
            )

        def add_sort_key(state: Column) -> Column:
            return F.struct(
                round_for_comparison(state["squares"]),
                alpha.alias("alpha"),
                state.alias("last"),
            )

        return F.aggregate(
            daily_means,
            make_state(daily_means[0], F.lit(0.0)),
            update_state,
            add_sort_key,
        )

    best_fit = F.array_min(F.transform(F.lit(list(weights)), evaluate_alpha))
    return (
        collect_daily_series(hourly, pollutant, min_days)
        .withColumn("best", best_fit)
        .select(
            "sensor_id",
            "n_days",
            "best.alpha",
            F.sqrt(F.try_divide("best.last.squares", F.col("n_days") - 1)).alias(
                "rmse"
            ),
            F.col("best.last.level").alias("forecast"),
        )
    )


def _with_same_hour_history(hourly: DataFrame, pollutant: str, depth: int) -> DataFrame:
    """Add the count, mean and latest value of up to ``depth`` preceding readings at the same hour of the day."""
    partition_cols = ["sensor_id", "hour"]
    hour_column = {"hour": utc_hour_of_day("datetime_from_utc")}

    def build_history_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(-depth, -1)
        return {
            "n_used": F.count("*").over(trailing_window).cast("int"),
            "forecast": F.avg("value").over(trailing_window),
            "latest": F.lag("value").over(window),
        }

    def apply_single_window(df: DataFrame) -> DataFrame:
        readings = get_valid_readings(df, pollutant).withColumns(hour_column)
        return readings.withColumns(
            build_history_columns(
                Window.partitionBy(*partition_cols).orderBy("datetime_from_utc")
            )
        )

    def apply_in_blocks(df: DataFrame) -> DataFrame:
        readings = get_valid_readings(df, pollutant).withColumns(hour_column)
        return with_row_window_columns(
            readings, partition_cols, "datetime_from_utc", depth, build_history_columns
        )

    return apply_by_group_size(
        hourly.filter(has_sensor_hour_key()).withColumns(hour_column),
        partition_cols,
        apply_single_window,
        apply_in_blocks,
    )
