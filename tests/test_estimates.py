"""Test sketch-based estimates and sampling against exact results."""

from __future__ import annotations

import numpy as np

from airtally.operators import estimates
from airtally.queries import completeness, levels
from airtally.queries import sql_parts as sql
from airtally.sources.datasets import load
from tests.builders import at, hourly, reading, collect_rows
from tests.comparing import fetch_sql_rows


def assert_close_counts(estimated, exact):
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= 0.05 * exact_count + 1


def test_approx_distinct_hours_is_within_tolerance(spark, data_dir):
    query = f"""SELECT sensor_id, count(*), count(DISTINCT datetime_from_utc)
        FROM hourly WHERE {sql.KEY_NOT_NULL} GROUP BY ALL"""
    assert_close_counts(
        collect_rows(completeness.approx_distinct_hours(spark, data_dir)),
        fetch_sql_rows(data_dir, query),
    )


def test_estimate_is_independent_of_duplicates_and_row_order(spark):
    readings_df = hourly(
        spark,
        [
            reading(sensor_id, at(hour))
            for sensor_id in range(3)
            for hour in range(2000 * sensor_id)
        ],
    )
    baseline_df, duplicated_df = (
        estimates.distinct_hours(df)
        for df in (
            readings_df.coalesce(1),
            readings_df.union(readings_df).repartition(5),
        )
    )
    assert collect_rows(baseline_df, "sensor_id", "approx_hours") == collect_rows(
        duplicated_df, "sensor_id", "approx_hours"
    )


def test_approx_reporting_sensors_is_within_tolerance(spark, data_dir):
    query = f"""SELECT period, count(*), count(DISTINCT sensor_id) FROM (
        SELECT *, strftime(datetime_from_utc, unnest(['%Y-%m-%d', '%Y-%m', '%Y', 'all'])) AS period
        FROM hourly WHERE {sql.KEY_NOT_NULL}) GROUP BY ALL"""
    estimated = collect_rows(completeness.approx_reporting_sensors(spark, data_dir))
    assert_close_counts(estimated, fetch_sql_rows(data_dir, query))


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = f"""SELECT pollutant, year(datetime_from_utc), count(*), list(value) FROM hourly
        WHERE pollutant IS NOT NULL AND datetime_from_utc IS NOT NULL AND {sql.IS_USABLE_VALUE} GROUP BY ALL"""
    estimated = collect_rows(levels.approx_value_quantiles(spark, data_dir))
    exact = fetch_sql_rows(data_dir, query)
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for row, (*_, size, values) in zip(estimated, exact):
        for quantile, estimate in zip((0.5, 0.9, 0.98), row[3:]):
            ranks = np.flatnonzero(np.sort(values) == estimate) + 1
            assert np.abs(ranks - quantile * size).min() <= 0.002 * size + 1


def test_sample_is_uniform_within_each_sensor(spark, data_dir):
    query = f"""SELECT {sql.KEY_COLUMNS}, value, count(*) OVER (PARTITION BY sensor_id),
        row_number() OVER (PARTITION BY sensor_id ORDER BY datetime_from_utc) FROM {sql.READINGS}"""
    rank_by_reading = {row[:4]: row[4] for row in fetch_sql_rows(data_dir, query)}
    count_by_sensor = {sensor_id: size for sensor_id, *_, size in rank_by_reading}
    sample = collect_rows(
        levels.sample_per_sensor(spark, data_dir),
        *sql.KEY_COLUMNS.split(", "),
        "value",
        "n_available",
        "pick",
    )

    expected_picks = [
        (sensor_id, pick + 1)
        for sensor_id, size in count_by_sensor.items()
        for pick in range(min(size, 100))
    ]
    assert [(row[0], row[4]) for row in sample] == expected_picks
    assert len({row[:2] for row in sample}) == len(sample)
    normalized_ranks = [(rank_by_reading[row[:4]] - 0.5) / row[3] for row in sample]
    assert abs(np.mean(normalized_ranks) - 0.5) <= 1.2 / np.sqrt(len(normalized_ranks))


def test_sample_depends_on_seed_but_not_on_partitioning(spark, sample_dir):
    readings_df = load(spark, sample_dir, "hourly")
    sample = collect_rows(estimates.sample_per_sensor(readings_df, 5, seed=1))
    assert (
        collect_rows(estimates.sample_per_sensor(readings_df.repartition(5), 5, seed=1))
        == sample
    )
    assert collect_rows(estimates.sample_per_sensor(readings_df, 5, seed=2)) != sample
