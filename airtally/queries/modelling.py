"""PM2.5 trend, forecasting and clustering queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtally.models import clusters, forecasts, next_day, trends
from airtally.queries import sql_parts as sql
from airtally.queries.sandbox import Sandbox
from airtally.sources.datasets import load


def trend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each sensor's readings.

    ``slope`` is the change per hour, and ``intercept`` is the fitted value at the sensor's first reading.
    """
    return trends.fit_linear_trend(load(spark, data_dir, "hourly"))


TREND_REGRESSION_SQL = f"""
SELECT sensor_id, count(*) AS n_readings,
    CASE WHEN count(*) > 1 THEN regr_slope(value, x) END AS slope,
    CASE WHEN count(*) > 1 THEN regr_intercept(value, x) END AS intercept,
    CASE WHEN min(value) < max(value) THEN pow(corr(value, x), 2) END AS r2
FROM (
    SELECT *, epoch(datetime_from_utc - min(datetime_from_utc) OVER (PARTITION BY sensor_id)) / 3600 AS x
    FROM {sql.PM25_READINGS}
) GROUP BY ALL"""


def daily_cycle_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each sensor's baseline level and daily cycle in a single regression.

    The cycle is modelled as one sinusoid over the UTC day; ``rmse`` is the residual error.
    """
    return trends.fit_daily_cycle(load(spark, data_dir, "hourly"))


DAILY_CYCLE_REGRESSION_SQL = f"""
WITH points AS (
    SELECT sensor_id, value AS y, hour(datetime_from_utc) AS h, sin(2 * pi() * h / 24) AS s, cos(2 * pi() * h / 24) AS c
    FROM {sql.PM25_READINGS}
), fits AS (
    SELECT sensor_id, var_pop(s) * var_pop(c) - pow(covar_pop(s, c), 2) AS determinant,
        (covar_pop(s, y) * var_pop(c) - covar_pop(c, y) * covar_pop(s, c)) / determinant AS sin_coef,
        (covar_pop(c, y) * var_pop(s) - covar_pop(s, y) * covar_pop(s, c)) / determinant AS cos_coef,
        avg(y) - sin_coef * avg(s) - cos_coef * avg(c) AS intercept
    FROM points GROUP BY sensor_id HAVING count(DISTINCT h) >= 12
)
SELECT sensor_id, count(*) AS n_readings, intercept, sin_coef, cos_coef,
    sqrt(avg(pow(y - intercept - sin_coef * s - cos_coef * c, 2))) AS rmse
FROM points JOIN fits USING (sensor_id) GROUP BY ALL"""


def robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-sensor trend that is robust to outliers such as smoke days and spikes.

    The line is fitted to daily means by least absolute deviations rather than least squares.
    """
    return trends.fit_robust_trend(load(spark, data_dir, "hourly"))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day of each sensor's most pronounced level shift relative to the rest of the network.

    An ``r2`` near 1 indicates a structural break in the series, such as a recalibration or relocation.
    """
    return trends.detect_level_shifts(load(spark, data_dir, "hourly"))


_BACKFITTING_CTES = ", ".join(f"""sweep_{iteration + 1} AS (
    SELECT *, avg(centred) OVER (PARTITION BY utc_day) AS network FROM (
        SELECT sensor_id, utc_day, own, own - avg(own - network) OVER (PARTITION BY sensor_id) AS centred
        FROM sweep_{iteration}))""" for iteration in range(trends.OFFSET_ITERATIONS))

LEVEL_SHIFTS_SQL = f"""
WITH sweep_0 AS (SELECT sensor_id, utc_day, ln(1 + mean) AS own, 0 AS network FROM {sql.PM25_DAYS} WHERE n >= 18),
{_BACKFITTING_CTES}, days AS (
    SELECT sensor_id, utc_day, centred - avg(centred) OVER (
        PARTITION BY utc_day ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS excess
    FROM sweep_{trends.OFFSET_ITERATIONS} QUALIFY excess IS NOT NULL
), sides AS (
    SELECT sensor_id, cut.utc_day AS shift_day, days.excess, (days.utc_day >= cut.utc_day)::int AS is_after
    FROM days JOIN days cut USING (sensor_id)
)
SELECT sensor_id, count(*) AS n_days, shift_day, regr_slope(excess, is_after) AS shift, regr_r2(excess, is_after) AS r2
FROM sides GROUP BY sensor_id, shift_day
HAVING sum(is_after) >= 7 AND sum(1 - is_after) >= 7 AND round(stddev_pop(excess), 6) > 0
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY round(r2, 6) DESC, shift_day) = 1"""


def network_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the network's monthly level, adjusted for sensors being added and removed.

    The raw mean rises when sensors are added in polluted areas, even if air quality is unchanged.
    """
    return trends.fit_network_trend(load(spark, data_dir, "hourly"))


def forecast_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its forecast: the mean of the previous seven readings at the same hour of day.

    The forecast uses only earlier readings and is the baseline for more complex hourly models.
    """
    return forecasts.hourly_forecast(load(spark, data_dir, "hourly"))


_ROLLING_FORECASTS = f"""(
SELECT {sql.KEY_COLUMNS}, value, (count(*) OVER w)::int AS n_used, avg(value) OVER w AS forecast, last(value) OVER w AS naive
FROM {sql.PM25_READINGS}
WINDOW w AS (
    PARTITION BY sensor_id, hour(datetime_from_utc) ORDER BY datetime_from_utc ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
))"""

FORECAST_HOURLY_SQL = f"SELECT * EXCLUDE (naive) FROM {_ROLLING_FORECASTS}"


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the seven-reading rolling forecast against a naive last-value baseline, per sensor and month.

    The forecast outperforms the baseline where ``mae`` is below ``naive_mae``.
    """
    return forecasts.backtest(load(spark, data_dir, "hourly"))


FORECAST_BACKTEST_SQL = f"""
SELECT sensor_id, date_trunc('month', datetime_from_utc)::date AS month_start, count(*) AS n_scored,
    avg(abs(forecast - value)) AS mae, sqrt(avg(pow(forecast - value, 2))) AS rmse, avg(abs(naive - value)) AS naive_mae
FROM {_ROLLING_FORECASTS} WHERE n_used = 7 GROUP BY ALL"""


def smoothed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each sensor's next daily mean with exponential smoothing.

    ``alpha`` is the smoothing factor that best fits the sensor's history; a high value means fast-changing levels.
    """
    return forecasts.forecast_exponential_smoothing(load(spark, data_dir, "hourly"))


SMOOTHED_FORECAST_SQL = f"""
WITH RECURSIVE series AS (
    SELECT sensor_id, mean, row_number() OVER (PARTITION BY sensor_id ORDER BY utc_day) AS nth,
        count(*) OVER (PARTITION BY sensor_id) AS n_days
    FROM {sql.PM25_DAYS}
), smoothed AS (
    SELECT sensor_id, n_days, nth, unnest(range(1, 10)) / 10 AS alpha, mean AS level, 0::double AS squares
    FROM series WHERE nth = 1 AND n_days >= 3
    UNION ALL
    SELECT s.sensor_id, s.n_days, s.nth, alpha, level + alpha * (mean - level), squares + pow(mean - level, 2)
    FROM smoothed p JOIN series s ON s.sensor_id = p.sensor_id AND s.nth = p.nth + 1
)
SELECT sensor_id, n_days, alpha, sqrt(squares / (n_days - 1)) AS rmse, level AS forecast
FROM smoothed WHERE nth = n_days
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY round(squares, 6), alpha) = 1"""


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next day's mean with one model for all sensors, for days after the training cut-off.

    ``previous`` is returned alongside ``predicted`` because the previous day's value is the baseline forecast.
    """
    return next_day.forecast_level(
        load(spark, data_dir, "hourly"), Sandbox(spark).path("model")
    ).rows


def predict_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sensor's probability of a next-day exceedance, for days after the training cut-off.

    ``exceeded`` is the observed outcome, so these rows can be used to tune an alert threshold.
    """
    return next_day.forecast_exceedance(load(spark, data_dir, "hourly")).rows


def cluster_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into four clusters by level, variability and completeness.

    The three features are standardised first so that none dominates because of its scale.
    """
    return clusters.cluster_by_level(load(spark, data_dir, "hourly"))


def cluster_daily_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into four clusters by daily profile.

    Profiles are normalised by each sensor's own level, which separates sites with rush-hour, evening and midday peaks.
    """
    return clusters.cluster_by_daily_shape(load(spark, data_dir, "hourly")).rows
