"""Tests for models that cannot be expressed in SQL, checked against brute-force results and held-out days."""

from __future__ import annotations

from datetime import date
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Observation
from pyspark.sql import functions as F

from airtally.models import clusters, next_day
from airtally.models.trends import fit_lad_line
from airtally.queries import modelling
from airtally.queries import sql_parts as sql
from airtally.sources.datasets import load
from tests.builders import INF, at, collect_rows, collect_values, make_full_day_readings
from tests.comparing import fetch_sql_rows

TEST_SET_SQL = f"""SELECT sensor_id, today.utc_day, today.mean AS actual, yesterday.mean AS previous
    FROM {sql.PM25_DAYS} today JOIN {sql.PM25_DAYS} yesterday USING (sensor_id)
    WHERE today.utc_day = yesterday.utc_day + 1 AND today.utc_day >= '2025-07-01'
        AND least(today.n, yesterday.n) >= 18"""


def brute_force_min_error(x, y):
    """Return the minimum mean absolute error of a linear fit.

    At least one optimal line passes through two of the points, so trying every pair is sufficient.
    """
    pairs = combinations(range(len(x)), 2)
    return min(
        np.abs(y - y[i] - (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i])).mean()
        for i, j in pairs
    )


def assert_valid_clusters(points, labels):
    """Assert that points are closest to their assigned centroid, and return their distances to it."""
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.99
    assert np.sum(assigned_distances**2) <= 0.5 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )
    return assigned_distances


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(0, 3500),
        st.sampled_from([0.0, 5.0]) | st.floats(0, 2000),
        min_size=3,
        max_size=25,
    )
)
def test_lad_fit_minimizes_mean_absolute_error(points):
    x, y = map(np.array, zip(*sorted(points.items())))
    intercept, slope, mae = fit_lad_line(x, y)
    assert mae == pytest.approx(np.abs(y - intercept - slope * x).mean(), abs=1e-7)
    assert mae <= brute_force_min_error(x, y) + 1e-5


def test_robust_trend_matches_brute_force_on_dirty_data(spark, awkward_dir):
    query = f"""SELECT sensor_id, list(utc_day - date '1970-01-01' ORDER BY utc_day), list(mean ORDER BY utc_day)
        FROM {sql.PM25_DAYS} GROUP BY ALL HAVING count(*) >= 3"""
    fits = collect_rows(modelling.robust_trend(spark, awkward_dir))
    series = fetch_sql_rows(awkward_dir, query)
    assert [fit[:2] for fit in fits] == [
        (sensor_id, len(days)) for sensor_id, days, _ in series
    ]
    for (*_, intercept, slope, mae), (_, days, means) in zip(fits, series):
        x, y = np.array(days) - days[0], np.array(means)
        assert mae == pytest.approx(np.abs(y - intercept - slope * x).mean(), abs=1e-9)
        assert mae == pytest.approx(brute_force_min_error(x, y), abs=1e-5)


def test_network_adjusted_trend_matches_full_least_squares_solution(spark, data_dir):
    query = f"""SELECT sensor_id, date_trunc('month', datetime_from_utc)::date, avg(value)
        FROM {sql.PM25_READINGS} GROUP BY ALL"""
    sensor_ids, month_starts, means = map(
        np.array, zip(*fetch_sql_rows(data_dir, query))
    )
    month_dummies, sensor_dummies = (
        column[:, None] == np.unique(column) for column in (month_starts, sensor_ids)
    )
    n_months = month_dummies.shape[1]
    n_sensors = sensor_dummies.shape[1]
    design_matrix = np.block(
        [
            [month_dummies, sensor_dummies],
            [np.zeros((n_sensors, n_months)), np.eye(n_sensors)],
        ]
    )
    month_effects = np.linalg.lstsq(
        design_matrix, np.append(means, np.zeros(n_sensors))
    )[0][:n_months]

    months, counts, raw_means, adjusted_means = zip(
        *collect_rows(modelling.network_adjusted_trend(spark, data_dir))
    )
    assert (months, counts) == (
        tuple(np.unique(month_starts)),
        tuple(month_dummies.sum(axis=0)),
    )
    assert raw_means == pytest.approx(means @ month_dummies / month_dummies.sum(axis=0))
    assert adjusted_means == pytest.approx(month_effects)


def test_clusters_by_level(spark, data_dir):
    query = f"""SELECT sensor_id, avg(value), stddev_pop(value), count(*) / 83999 * 100
        FROM {sql.PM25_READINGS} GROUP BY ALL HAVING count(*) >= 24"""
    result = np.array(collect_rows(modelling.cluster_sensors(spark, data_dir)))
    np.testing.assert_allclose(
        result[:, :4], fetch_sql_rows(data_dir, query), atol=1e-9
    )
    features = result[:, 1:4]
    assert_valid_clusters(
        (features - features.mean(axis=0)) / features.std(axis=0),
        result[:, 4].astype(int),
    )


def test_clusters_by_daily_shape(spark, data_dir):
    query = f"""SELECT sensor_id, sum(n)::bigint, list(mean ORDER BY written_hour) FROM (
        SELECT sensor_id, hour(try_strptime(datetime_from_local[:19], '%Y-%m-%dT%H:%M:%S')) AS written_hour,
            count(*) AS n, avg(value) AS mean
        FROM {sql.PM25_READINGS} WHERE written_hour IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL HAVING count(*) = 24 AND max(mean) > 0"""
    sensors = fetch_sql_rows(data_dir, query)
    result = clusters.cluster_by_daily_shape(load(spark, data_dir, "hourly"))
    rows = collect_rows(result.rows)
    assert [row[:2] for row in rows] == [sensor[:2] for sensor in sensors]

    daily_profiles = np.array(
        [np.divide(means, np.mean(means)) for *_, means in sensors]
    )
    labels = np.array([row[2] for row in rows])
    assert [row[3] for row in rows] == pytest.approx(
        assert_valid_clusters(daily_profiles, labels)
    )
    assert result.mean_shapes[0] == pytest.approx(
        daily_profiles[labels == 0].mean(axis=0)
    )


def test_seeded_clustering_is_independent_of_partitioning(spark, sample_dir):
    readings_df = load(spark, sample_dir, "hourly")
    first_df, second_df = (
        clusters.cluster_by_level(df, k=3, seed=7)
        for df in (readings_df, readings_df.repartition(5))
    )
    assert collect_rows(first_df, "sensor_id", "cluster") == collect_rows(
        second_df, "sensor_id", "cluster"
    )


@pytest.mark.parametrize("levels", [[], [5, 5], [1, 2], [1] * 40 + [1.001, 1.002, 900]])
def test_one_cluster_per_level_when_at_most_k_distinct_levels(spark, levels):
    result_df = clusters.cluster_by_level(
        make_full_day_readings(spark, {n: [level] for n, level in enumerate(levels)})
    )
    assert len(set(collect_values(result_df, "cluster"))) == len(set(levels))


def test_both_forecasts_cover_each_valid_day_with_valid_previous_day(
    spark, awkward_dir
):
    # Using an Observation makes the session non-serializable, as it is after a push job.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    level_df = modelling.forecast_next_day(spark, awkward_dir)
    exceedance_df = modelling.predict_exceedance(spark, awkward_dir)
    rows = collect_rows(level_df.join(exceedance_df, ["sensor_id", "utc_day"], "full"))
    test_set = fetch_sql_rows(awkward_dir, TEST_SET_SQL)
    assert test_set and [row[:2] for row in rows] == [sample[:2] for sample in test_set]
    for *_, actual, _, predicted, exceeded, probability in rows:
        assert 0 <= predicted < INF and 0 <= probability <= 1
        assert exceeded == (round(actual, 6) > 35)


def test_level_forecast_beats_persistence_baseline(spark, sandbox, large_sample_dir):
    forecast = next_day.forecast_level(
        load(spark, large_sample_dir, "hourly"), sandbox.path("model")
    )
    rows = collect_rows(forecast.rows)
    test_set = fetch_sql_rows(large_sample_dir, TEST_SET_SQL)
    assert [row[:2] for row in rows] == [sample[:2] for sample in test_set]
    np.testing.assert_allclose(
        [row[2:4] for row in rows], [sample[2:] for sample in test_set]
    )

    actual, previous, predicted = np.array([row[2:] for row in rows]).T
    assert predicted.min() >= 0
    assert forecast.rmse == pytest.approx(np.sqrt(np.mean((predicted - actual) ** 2)))
    assert forecast.persistence_rmse == pytest.approx(
        np.sqrt(np.mean((previous - actual) ** 2))
    )
    assert forecast.rmse < 0.95 * forecast.persistence_rmse


def test_exceedance_forecast_has_high_roc_auc(spark, large_sample_dir):
    forecast = next_day.forecast_exceedance(load(spark, large_sample_dir, "hourly"))
    rows = collect_rows(forecast.rows)
    test_set = fetch_sql_rows(large_sample_dir, TEST_SET_SQL)
    assert [row[:3] for row in rows] == [
        (*sample[:2], round(sample[2], 6) > 35) for sample in test_set
    ]

    positive_scores, negative_scores = (
        np.array([p for *_, exceeded, p in rows if exceeded is label])
        for label in (True, False)
    )
    auc = np.mean(np.sign(positive_scores[:, None] - negative_scores)) / 2 + 0.5
    assert auc >= 0.9
    assert forecast.area_under_roc == pytest.approx(auc, abs=1e-3)


def test_forecasts_do_not_leak_same_day_or_future_data(spark, sandbox):
    rng = np.random.default_rng(8)
    cutoff_date = date(2024, 1, 21)
    readings_df = make_full_day_readings(
        spark, {sensor_id: rng.uniform(0, 70, 26) for sensor_id in range(3)}
    )
    is_earlier = F.col("datetime_from_utc") < at(days=23)
    perturbed_df = readings_df.withColumn(
        "value", F.when(is_earlier, F.col("value")).otherwise(500.0)
    )

    def collect_forecasts(df, model_name):
        level_df = next_day.forecast_level(
            df, sandbox.path(model_name), cutoff_date
        ).rows
        joined_df = level_df.join(
            next_day.forecast_exceedance(df, cutoff_date).rows, ["sensor_id", "utc_day"]
        )
        return np.array(
            collect_rows(
                joined_df.filter("utc_day <= '2024-01-24'"), "predicted", "probability"
            )
        )

    original_forecasts = collect_forecasts(readings_df, "before")
    assert len(original_forecasts) == 12
    np.testing.assert_allclose(
        collect_forecasts(perturbed_df, "after"), original_forecasts
    )


def test_forecasts_fall_back_to_baselines_without_training_data(spark, sandbox):
    readings_df = make_full_day_readings(spark, {1: [10, 50]})
    cutoff_date = date(2024, 1, 1)
    assert collect_values(
        next_day.forecast_level(readings_df, sandbox.path("model"), cutoff_date).rows,
        "predicted",
    ) == [10]
    assert collect_values(
        next_day.forecast_exceedance(readings_df, cutoff_date).rows, "probability"
    ) == [0.5]
