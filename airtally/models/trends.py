"""Regressions: one per sensor, and one across the network."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.balance import broadcast_if_small
from airtally.config import PM25
from airtally.functions.numbers import (
    array_literal,
    round_for_comparison,
    weighted_mean,
)
from airtally.functions.times import (
    SECONDS_PER_HOUR,
    seconds_between,
    time_bucket_start,
    utc_hour_of_day,
)
from airtally.operators.arrivals import get_valid_readings
from airtally.operators.ranking import top_n_per_group
from airtally.operators.series import BLOCK_SECONDS
from airtally.operators.summaries import daily_summary, summarise_months, get_valid_days
from airtally.scratch import checkpoint
from airtally.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The search for a robust slope ends when what is left of it moves no point of the line by more than this.
_LINE_FIT_TOLERANCE = 1e-7

# How often the sensors' offsets are refined in the search for level shifts.
OFFSET_ITERATIONS = 4


def fit_linear_trend(hourly: DataFrame, pollutant: str = PM25) -> DataFrame:
    """Each sensor's least-squares line of value on the hours since its first reading.

    Moments are taken within blocks of time and then pooled. That needs no second pass to find the first
    reading, and keeps the precision that hours counted from the epoch would lose.
    """
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    blocks = (
        get_valid_readings(hourly, pollutant)
        .withColumn(
            "block_start", time_bucket_start("datetime_from_utc", BLOCK_SECONDS)
        )
        .withColumn(
            "x", seconds_between("block_start", "datetime_from_utc") / SECONDS_PER_HOUR
        )
        .groupBy("sensor_id", "block_start")
        .agg(
            F.count("*").alias("n"),
            F.min("datetime_from_utc").alias("first_utc"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
            F.var_pop("x").alias("xx"),
            F.var_pop("value").alias("yy"),
            F.covar_pop("x", "value").alias("xy"),
            F.avg("x").alias("x"),
            F.avg("value").alias("y"),
        )
    )
    sensor = Window.partitionBy("sensor_id")
    dx, dy = x - F.col("mean_x"), y - F.col("mean_y")
    moments = (
        blocks.withColumn(
            "x",
            x
            + seconds_between(F.min("first_utc").over(sensor), "block_start")
            / SECONDS_PER_HOUR,
        )
        .withColumns(
            {
                f"mean_{name}": F.sum(n * F.col(name)).over(sensor)
                / F.sum(n).over(sensor)
                for name in "xy"
            }
        )
        .groupBy("sensor_id", "mean_x", "mean_y")
        .agg(
            F.sum(n).alias("n_readings"),
            (F.min("least") < F.max("greatest")).alias("varies"),
            weighted_mean(F.col("xx") + dx * dx, n).alias("xx"),
            weighted_mean(F.col("yy") + dy * dy, n).alias("yy"),
            weighted_mean(F.col("xy") + dx * dy, n).alias("xy"),
        )
    )
    slope = F.when(F.col("varies"), F.try_divide("xy", "xx")).when(
        F.col("n_readings") > 1, 0.0
    )
    return moments.select(
        "sensor_id",
        "n_readings",
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.when(F.col("varies"), slope * F.try_divide("xy", "yy")).alias("r2"),
    )


def fit_daily_cycle(
    hourly: DataFrame, pollutant: str = PM25, min_hours_of_day: int = 12
) -> DataFrame:
    """Each sensor's least-squares fit of a level plus one sine wave over the UTC day.

    Readings at one hour of the day share their regressors, so 24 weighted means give the same fit, and
    the spread within each hour adds to the error.
    """
    n = F.col("n")
    sin = F.col("sin")
    cos = F.col("cos")
    y = F.col("y")
    angle = F.col("hour") * (2 * math.pi / 24)

    def covariance(a: Column, b: Column) -> Column:
        return weighted_mean(a * b, n) - weighted_mean(a, n) * weighted_mean(b, n)

    ss = covariance(sin, sin)
    cc = covariance(cos, cos)
    sc = covariance(sin, cos)
    sy, cy = covariance(sin, y), covariance(cos, y)
    sin_coef = F.try_divide(sy * cc - cy * sc, ss * cc - sc * sc)
    cos_coef = F.try_divide(cy * ss - sy * sc, ss * cc - sc * sc)
    intercept = (
        weighted_mean(y, n)
        - sin_coef * weighted_mean(sin, n)
        - cos_coef * weighted_mean(cos, n)
    )
    fits = (
        get_valid_readings(hourly, pollutant)
        .groupBy("sensor_id", utc_hour_of_day("datetime_from_utc").alias("hour"))
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("y"),
            F.var_pop("value").alias("spread"),
        )
        .withColumns({"sin": F.sin(angle), "cos": F.cos(angle)})
        .groupBy("sensor_id")
        .agg(
            F.sum(n).alias("n_readings"),
            intercept.alias("intercept"),
            sin_coef.alias("sin_coef"),
            cos_coef.alias("cos_coef"),
            F.collect_list(F.struct("n", "y", "spread", "sin", "cos")).alias("hours"),
        )
        .where(F.array_size("hours") >= min_hours_of_day)
    )

    def add_squared_error(so_far: Column, hour: Column) -> Column:
        fitted = (
            F.col("intercept")
            + F.col("sin_coef") * hour["sin"]
            + F.col("cos_coef") * hour["cos"]
        )
        return so_far + hour["n"] * (hour["spread"] + F.pow(hour["y"] - fitted, 2))

    rmse = F.sqrt(
        F.aggregate("hours", F.lit(0.0), add_squared_error) / F.col("n_readings")
    )
    return fits.withColumn("rmse", rmse).drop("hours")


def fit_robust_trend(
    hourly: DataFrame, pollutant: str = PM25, min_days: int = 3
) -> DataFrame:
    """Each sensor's line of least absolute error through its daily means, which smoke days do not dominate."""

    @F.pandas_udf("intercept double, slope_per_day double, mean_abs_error double")
    def fit(days: pd.Series, means: pd.Series) -> pd.DataFrame:
        lines = [fit_lad_line(x - x[0], y) for x, y in zip(days, means)]
        return pd.DataFrame(
            lines, columns=["intercept", "slope_per_day", "mean_abs_error"]
        )

    return (
        collect_daily_series(hourly, pollutant, min_days)
        .select(
            "sensor_id", "n_days", fit("series.day", "series.mean_value").alias("line")
        )
        .select("sensor_id", "n_days", "line.*")
    )


def fit_lad_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Intercept, slope and mean absolute error of the best line through points with ascending ``x``.

    For a given slope the best intercept is the median residual. The error is then convex in the slope,
    and falls for as long as the points above the line lie further right than those below it.
    """
    steps = np.diff(y) / np.diff(x)
    low = steps.min()
    high = steps.max()
    half = len(x) // 2
    while (
        low < (slope := low / 2 + high / 2) < high
        and (high - low) * (x[-1] - x[0]) > _LINE_FIT_TOLERANCE
    ):
        by_residual = x[np.argpartition(y - slope * x, half)]
        if by_residual[-half:].sum() > by_residual[:half].sum():
            low = slope
        else:
            high = slope
    residuals = y - slope * x
    intercept = np.median(residuals)
    return intercept, slope, np.abs(residuals - intercept).mean()


def collect_daily_series(hourly: DataFrame, pollutant: str, min_days: int) -> DataFrame:
    """Each sensor's daily means as one ``series`` in day order: a few kilobytes per year of record."""
    point = F.struct(F.unix_date("utc_day").alias("day"), "mean_value")
    sensors = daily_summary(hourly, pollutant).groupBy("sensor_id")
    series = sensors.agg(
        F.count("*").alias("n_days"),
        F.sort_array(F.collect_list(point)).alias("series"),
    )
    return series.where(F.col("n_days") >= min_days)


def detect_level_shifts(
    hourly: DataFrame, pollutant: str = PM25, min_days: int = 7
) -> DataFrame:
    """The day from which each sensor's level differs most from before, as after a recalibration or a move.

    A valid day counts as log(1 + mean) less the level of the other sensors that day, so shared weather cancels
    out; days without another sensor are left out. Each of those counts by how far it lies from its own usual level,
    so that none moves the baseline by joining or leaving. ``shift`` is the step in this figure, with at least
    ``min_days`` on either side, and ``r2`` the share of the sensor's variance that the step explains. Sensors
    without any variance are left out.
    """
    days = checkpoint(
        get_valid_days(hourly, pollutant).select(
            "sensor_id", "utc_day", F.log1p("mean_value").alias("own")
        )
    )
    # Sensors' offsets and days' levels are estimated in turn, each from the other.
    levelled = days.withColumn("network", F.lit(0.0))
    for _ in range(OFFSET_ITERATIONS):
        offsets = levelled.groupBy("sensor_id").agg(
            F.avg(F.col("own") - F.col("network")).alias("offset")
        )
        centred = days.join(offsets, "sensor_id").withColumn(
            "centred", F.col("own") - F.col("offset")
        )
        by_day = centred.groupBy("utc_day").agg(
            F.avg("centred").alias("network"), F.count("*").alias("n_sensors")
        )
        network = broadcast_if_small(by_day)
        levelled = days.join(network, "utc_day")
    n_sensors = F.col("n_sensors")
    above_others = (F.col("centred") - F.col("network")) * F.try_divide(
        n_sensors, n_sensors - 1
    )

    whole = Window.partitionBy("sensor_id")
    before = whole.orderBy("utc_day").rowsBetween(Window.unboundedPreceding, -1)
    n, n_before = F.col("n_days"), F.col("n_before")
    splits = (
        centred.join(network, "utc_day")
        .where(n_sensors > 1)
        .withColumn("excess", above_others)
        .select(
            "sensor_id",
            F.col("utc_day").alias("shift_day"),
            F.count("*").over(whole).alias("n_days"),
            F.count("*").over(before).alias("n_before"),
            F.var_pop("excess").over(whole).alias("variance"),
            (F.avg("excess").over(whole) - F.avg("excess").over(before)).alias("lead"),
        )
        .where(
            (F.least(n_before, n - n_before) >= min_days)
            & (round_for_comparison(F.sqrt("variance")) > 0)
        )
        .withColumn("shift", F.try_divide(F.col("lead") * n, n - n_before))
        .withColumn(
            "r2",
            F.try_divide(F.col("shift") * F.col("lead") * n_before / n, "variance"),
        )
    )
    best = top_n_per_group(
        splits, ["sensor_id"], [round_for_comparison("r2").desc(), "shift_day"], 1
    )
    return best.select("sensor_id", "n_days", "shift_day", "shift", "r2")


def fit_network_trend(hourly: DataFrame, pollutant: str = PM25) -> DataFrame:
    """The network's level in each month, corrected for sensors that join and leave.

    A sensor-month's mean is modelled as the month's level plus the sensor's offset, with the squared
    offsets as a penalty. The best offset of a sensor with n months is the sum of its residuals over n + 1.
    Putting that in leaves one linear equation per month. The cluster adds up its coefficients in a single
    pass, and only this months-by-months system is solved locally, however many sensors there are.
    """
    sensor_months = checkpoint(
        summarise_months(hourly, pollutant).select(
            "sensor_id", "month_start", "mean_value"
        )
    )
    month_number = F.unix_date("month_start")
    calendar = sorted(
        number for (number,) in sensor_months.select(month_number).distinct().collect()
    )

    own_months = F.transform("months.month_start", lambda month: F.unix_date(month))
    has_month = F.transform(
        array_literal(calendar, "int"),
        lambda month: F.array_contains("own", month).cast("double"),
    )
    equations = (
        sensor_months.groupBy("sensor_id")
        .agg(
            F.collect_list(F.struct("month_start", "mean_value")).alias("months"),
            F.sum("mean_value").alias("own_total"),
            (1 / (F.count("*") + 1)).alias("share"),
        )
        .withColumn("own", own_months)
        .select(
            "own_total",
            "share",
            "months",
            array_to_vector(has_month).alias("has_month"),
        )
        .select("own_total", "share", "has_month", F.inline("months"))
        .groupBy("month_start")
        .agg(
            F.count("*").alias("n_sensors"),
            F.avg("mean_value").alias("raw_mean"),
            F.sum(F.col("mean_value") - F.col("share") * F.col("own_total")).alias(
                "target"
            ),
            Summarizer.sum(F.col("has_month"), F.col("share")).alias("coupling"),
        )
        .collect()
    )
    equations.sort(key=lambda equation: equation.month_start)
    coefficients = np.diag([float(equation.n_sensors) for equation in equations])
    for row, equation in zip(coefficients, equations):
        row -= equation.coupling.toArray()
    levels = np.linalg.solve(coefficients, [equation.target for equation in equations])

    months = {
        name: [equation[name] for equation in equations]
        for name in ("month_start", "n_sensors", "raw_mean")
    }
    schema = "month_start date, n_sensors bigint, raw_mean double, adjusted_mean double"
    return hourly.sparkSession.createDataFrame(
        pa.table(months | {"adjusted_mean": levels}), schema
    )
