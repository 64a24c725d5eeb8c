"""Next-day forecast models across all sensors, trained on days before a cut-off date and tested on the rest."""

from __future__ import annotations

import logging
from calendar import MONDAY, SATURDAY, SUNDAY
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.config import MIN_READINGS_PER_DAY, PM25, PM25_LIMIT
from airtally.functions.numbers import exceeds_limit, finite_or_null, is_finite
from airtally.functions.times import utc_hour_of_day
from airtally.operators.arrivals import get_valid_readings
from airtally.operators.summaries import summarise_days
from airtally.scratch import checkpoint

log = logging.getLogger(__name__)

TRAIN_CUTOFF_DATE = date(2025, 7, 1)

_EVENING_START_HOUR = 18
_BASELINE_WINDOW_DAYS = 60


@dataclass(frozen=True)
class LevelForecast:
    """Test-set forecasts, their RMSE, and the RMSE of a persistence (previous-day) baseline."""

    rows: DataFrame
    rmse: float | None
    persistence_rmse: float | None


@dataclass(frozen=True)
class ExceedanceForecast:
    """Test-set exceedance probabilities, and their ROC AUC if both classes are present."""

    rows: DataFrame
    area_under_roc: float | None


def build_daily_features(hourly: DataFrame, pollutant: str = PM25) -> DataFrame:
    """Return each valid day that follows a valid day, with its ``actual`` mean, the ``previous`` one and ``signals``.

    ``signals`` holds features from earlier days only: the daily and evening means of the last two valid days, the
    sensor's rolling baseline, and a previous-day interaction term for each day of the week on which traffic changes.
    All are means of log(1 + value), which is robust to a single faulty spike.
    """
    log_value = F.log1p("value")
    evening_mean = F.avg(
        F.when(utc_hour_of_day("datetime_from_utc") >= _EVENING_START_HOUR, log_value)
    )
    valid_days = summarise_days(
        get_valid_readings(hourly, pollutant),
        F.avg(log_value).alias("whole"),
        F.coalesce(evening_mean, F.avg(log_value)).alias("late"),
    ).filter(F.col("n_readings") >= MIN_READINGS_PER_DAY)

    sensor_window = Window.partitionBy("sensor_id").orderBy("day_number")
    prev_day = F.lag("whole").over(sensor_window)
    prev_evening = F.lag("late").over(sensor_window)
    features = F.array(
        prev_day,
        prev_evening,
        F.coalesce(F.lag("whole", 2).over(sensor_window), prev_day),
        F.coalesce(F.lag("late", 2).over(sensor_window), prev_evening),
        F.avg("whole").over(sensor_window.rangeBetween(-_BASELINE_WINDOW_DAYS, -1)),
        *(
            F.when(F.weekday("utc_day") == int(day), prev_day).otherwise(0.0)
            for day in (SATURDAY, SUNDAY, MONDAY)
        ),
    )
    features_df = valid_days.withColumn("day_number", F.unix_date("utc_day")).select(
        "sensor_id",
        "utc_day",
        F.col("mean_value").alias("actual"),
        F.lag("mean_value").over(sensor_window).alias("previous"),
        features.alias("signals"),
        (F.lag("day_number").over(sensor_window) == F.col("day_number") - 1).alias(
            "follows"
        ),
    )
    return features_df.filter("follows").drop("follows")


def forecast_level(
    hourly: DataFrame,
    model_path: str,
    cut_off: date = TRAIN_CUTOFF_DATE,
    pollutant: str = PM25,
) -> LevelForecast:
    """Fit a model of the next day's mean, save it to the new directory ``model_path``, and score with the saved copy.

    If the training set is empty, no model is saved and the forecast falls back to the previous day's mean.
    """
    features = array_to_vector(F.transform("signals", lambda feature: F.expm1(feature)))
    train_df, test_df = _train_test_split(
        checkpoint(build_daily_features(hourly, pollutant)).withColumn(
            "features", features
        ),
        cut_off,
    )
    train_df = train_df.filter(is_finite(F.col("actual")))

    if train_df.isEmpty():
        scored_df = test_df.withColumn("prediction", F.col("previous"))
    else:
        # Light regularisation keeps the fit well defined when there are fewer rows than features.
        LinearRegression(labelCol="actual", regParam=1e-4).fit(train_df).save(
            model_path
        )
        scored_df = LinearRegressionModel.load(model_path).transform(test_df)

    predicted = F.greatest(
        F.coalesce(finite_or_null(F.col("prediction")), "previous"), F.lit(0.0)
    )
    predictions_df = scored_df.select(
        "sensor_id", "utc_day", "actual", "previous", predicted.alias("predicted")
    )
    rmse_exprs = (
        F.sqrt(F.avg(F.pow(F.col(name) - F.col("actual"), 2)))
        for name in ("predicted", "previous")
    )
    forecast = LevelForecast(predictions_df, *predictions_df.agg(*rmse_exprs).first())
    log.info(
        "next-day test RMSE %s; repeating the previous day: %s",
        forecast.rmse,
        forecast.persistence_rmse,
    )
    return forecast


def forecast_exceedance(
    hourly: DataFrame,
    cut_off: date = TRAIN_CUTOFF_DATE,
    pollutant: str = PM25,
    limit: float = PM25_LIMIT,
) -> ExceedanceForecast:
    """Predict the probability that the next day's mean exceeds ``limit``, using logistic regression.

    If the training set does not contain both classes, every day gets its smoothed positive rate.
    """
    labelled_df = checkpoint(build_daily_features(hourly, pollutant)).withColumns(
        {
            "features": array_to_vector("signals"),
            "label": exceeds_limit("actual", limit).cast("double"),
        }
    )
    train_df, test_df = _train_test_split(labelled_df, cut_off)

    n_rows, n_exceeded = _count_labels(train_df)
    if 0 < n_exceeded < n_rows:
        model = LogisticRegression(regParam=1e-3, maxIter=20, tol=1e-4).fit(train_df)
        # ``model.transform`` would send the model's session to the executors, which fails in Spark 4.1 once any
        # job of that session has used an ``Observation``.
        margin = sum(
            (
                F.col("signals")[i] * float(weight)
                for i, weight in enumerate(model.coefficients)
            ),
            F.lit(0.0),
        )
        scored_df = test_df.withColumn(
            "probability", 1 / (1 + F.exp(-margin - model.intercept))
        )
    else:
        scored_df = test_df.withColumn(
            "probability", F.lit((n_exceeded + 1) / (n_rows + 2))
        )

    n_rows, n_exceeded = _count_labels(test_df)
    auc = None
    if 0 < n_exceeded < n_rows:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            scored_df
        )
    log.info("next-day exceedance: test area under the ROC curve %s", auc)
    predictions_df = scored_df.select(
        "sensor_id", "utc_day", (F.col("label") == 1).alias("exceeded"), "probability"
    )
    return ExceedanceForecast(predictions_df, auc)


def _train_test_split(df: DataFrame, cut_off: date) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("utc_day") < F.lit(cut_off)
    return df.filter(is_train), df.filter(~is_train)


def _count_labels(df: DataFrame) -> tuple[int, int]:
    return tuple(df.agg(F.count("*"), F.count_if(F.col("label") == 1)).first())
