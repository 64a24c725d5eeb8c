"""Compare window operators partitioned by time block with plain Python reference implementations."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from airtally.functions.times import SECONDS_PER_DAY
from airtally.operators import series
from airtally.operators.summaries import compute_rolling_24h_mean
from tests.builders import at, make_df, hourly, reading, collect_rows

SPANS_SCHEMA = "key int, start timestamp, end timestamp, weight bigint"


@pytest.fixture
def points():
    """A dense series, a sparse series with empty time blocks, and a single-point series."""
    rng = Random(1)
    days_by_key = {
        1: rng.sample(range(200), 150),
        2: rng.sample(range(-1000, 1000), 25),
        3: [5],
    }
    return sorted(
        (key, at(days=day), rng.randrange(100))
        for key in days_by_key
        for day in days_by_key[key]
    )


@pytest.fixture
def spans():
    """Duplicate, adjacent and nested intervals, some spanning several time blocks."""
    rng = Random(2)
    starts = [(rng.randrange(2), rng.randrange(1500)) for _ in range(300)]
    return [
        (key, at(days=day), at(days=day + rng.choice([0, 1, 1, 2, 3, 8] * 5 + [90])), 1)
        for key, day in starts
    ]


def get_earlier_points(points, key, time):
    return [(t, amount) for k, t, amount in points if k == key and t < time]


def test_range_window_includes_rows_across_block_boundaries(spark, points):
    def build_lag_columns(window):
        is_recent = (
            F.unix_seconds("time") - F.unix_seconds(F.lag("time").over(window))
            <= 3 * SECONDS_PER_DAY
        )
        return {"previous": F.when(is_recent, F.lag("amount").over(window))}

    df = make_df(spark, "key int, time timestamp, amount int", points)
    expected = [
        (
            key,
            time,
            amount,
            next(
                (
                    a
                    for t, a in get_earlier_points(points, key, time)[-1:]
                    if (time - t).days <= 3
                ),
                None,
            ),
        )
        for key, time, amount in points
    ]
    assert (
        collect_rows(
            series.with_range_window_columns(
                df, ["key"], "time", 3 * SECONDS_PER_DAY, build_lag_columns
            )
        )
        == expected
    )


def test_row_window_includes_preceding_rows_regardless_of_age(spark, points):
    df = make_df(spark, "key int, time timestamp, amount int", points)
    result_df = series.with_row_window_columns(
        df,
        ["key"],
        "time",
        4,
        lambda window: {
            "seen": F.collect_list("amount").over(window.rowsBetween(-4, -1))
        },
    )
    assert collect_rows(result_df) == [
        (k, t, a, [amount for _, amount in get_earlier_points(points, k, t)[-4:]])
        for k, t, a in points
    ]


def test_trailing_sums_exclude_window_lower_bound(spark, points):
    df = make_df(spark, "key int, time timestamp, amount int", points)
    expected = [
        (
            key,
            time,
            amount,
            amount
            + sum(
                a
                for t, a in get_earlier_points(points, key, time)
                if (time - t).days < 7
            ),
        )
        for key, time, amount in points
    ]
    assert (
        collect_rows(
            series.with_trailing_sums(
                df, ["key"], "time", 7 * SECONDS_PER_DAY, total=F.col("amount")
            )
        )
        == expected
    )


@pytest.mark.parametrize("tolerance_days", [0, 2])
def test_merge_intervals_matches_reference(spark, spans, tolerance_days):
    expected = []
    for key, start, end, weight in sorted(spans):
        if (
            expected
            and expected[-1][0] == key
            and start <= expected[-1][2] + timedelta(tolerance_days)
        ):
            _, start, merged_end, merged_weight = expected.pop()
            end = max(end, merged_end)
            weight = weight + merged_weight
        expected.append((key, start, end, weight))
    assert (
        collect_rows(
            series.merge_intervals(
                make_df(spark, SPANS_SCHEMA, spans),
                ["key"],
                tolerance_days * SECONDS_PER_DAY,
            )
        )
        == expected
    )


def test_max_previous_end_uses_only_intervals_that_start_earlier(spark, spans):
    expected = [
        (
            key,
            start,
            end,
            weight,
            max((e for k, s, e, _ in spans if k == key and s < start), default=None),
        )
        for key, start, end, weight in sorted(spans)
    ]
    assert (
        collect_rows(
            series.with_max_previous_end(make_df(spark, SPANS_SCHEMA, spans), ["key"])
        )
        == expected
    )


def test_rolling_mean_recovers_once_outlier_leaves_window(spark):
    readings_df = hourly(
        spark, [reading(1, at(hour), 1e30 if hour == 0 else 0.1) for hour in range(26)]
    )
    means = [
        mean
        for _, mean in collect_rows(
            compute_rolling_24h_mean(readings_df), "datetime_from_utc", "mean_24h"
        )
    ]
    assert means[23:] == pytest.approx([1e30 / 24, 0.1, 0.1], rel=1e-12)


@pytest.mark.parametrize(
    "fills", [{0: 3.4e38}, {0: 1e308, 1: 1e308}, {36: 1e308, 35: 1e308}]
)
def test_rolling_mean_ignores_readings_outside_window(spark, fills):
    values_by_hour = dict.fromkeys(range(60), 10.0) | fills | {60: 20_000.0}
    means_df = compute_rolling_24h_mean(
        hourly(
            spark,
            [reading(1, at(hour), value) for hour, value in values_by_hour.items()],
        )
    )
    assert collect_rows(means_df, "datetime_from_utc", "mean_24h")[-1] == (
        at(60),
        pytest.approx(20_230 / 24, rel=1e-12),
    )
