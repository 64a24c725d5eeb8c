"""Tests for the analyses, using small inputs with hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pytest import approx

from airtally import schemas
from airtally.config import TimeRange
from airtally.models import forecasts, trends
from airtally.operators import coverage, neighbours, quality, regions, runs, summaries
from airtally.operators.air_quality_index import nowcast
from airtally.operators.csv_checks import infer_types
from airtally.operators.sites import get_active_sensors, count_sites_per_box
from airtally.plans.reports import build_site_hours
from tests.builders import (
    NAN,
    at,
    make_df,
    hourly,
    reading,
    collect_rows,
    site,
    sites,
    make_full_day_readings,
)


def series(spark, values_by_hour):
    return hourly(
        spark,
        [
            reading(1, at(hour), float(value))
            for hour, value in dict(values_by_hour).items()
        ],
    )


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


def ledger(spark, *entries):
    rows = [
        ("job", "load", at(start), end and at(end), status, None, None, n)
        for start, end, status, n in entries
    ]
    return make_df(spark, schemas.JOB_LEDGER, rows)


def test_fits_linear_trend_to_three_points(spark):
    assert collect_rows(trends.fit_linear_trend(series(spark, {5: 1, 6: 2, 7: 6}))) == [
        approx((1, 3, 2.5, 0.5, 25 / 28))
    ]


def test_fits_daily_cycle_to_sinusoid_with_alternating_noise(spark):
    angles = [hour * math.pi / 12 for hour in range(24)]
    values = [
        10 + 3 * math.sin(angle) - 2 * math.cos(angle) + (-1) ** hour
        for hour, angle in enumerate(angles)
    ]
    assert collect_rows(trends.fit_daily_cycle(series(spark, enumerate(values)))) == [
        approx((1, 24, 10, 3, -2, 1))
    ]


def test_hourly_forecast_uses_same_hour_of_previous_days(spark):
    readings_df = series(spark, {0: 2, 1: 99, 24: 4, 72: 9, 96: 4.5})
    actual = collect_rows(
        forecasts.hourly_forecast(readings_df, depth=2),
        "datetime_from_utc",
        "n_used",
        "forecast",
    )
    assert [row[1:] for row in actual] == [
        (0, None),
        (0, None),
        (1, 2),
        (2, 3),
        (2, 6.5),
    ]
    assert collect_rows(forecasts.backtest(readings_df, depth=2)) == [
        (1, day(0), 2, 4, approx(20**0.5), 4.75)
    ]


def test_exponential_smoothing_selects_weight_with_lowest_error(spark):
    # The one-step forecast errors are 10 and 1 for weight 0.5, and 10 and 4 for weight 1.0.
    result_df = forecasts.forecast_exponential_smoothing(
        make_full_day_readings(spark, {1: [10, 20, 16]}), weights=(0.5, 1.0)
    )
    assert collect_rows(result_df) == [approx((1, 3, 0.5, (101 / 2) ** 0.5, 15.5))]


def test_nowcast_weight_is_min_max_ratio_floored_at_half(spark):
    actual = collect_rows(
        nowcast(series(spark, {0: 8, 1: 10, 3: 40, 9: 5})),
        "hour_start",
        "nowcast",
        "aqi",
    )
    assert actual == [
        (at(1), approx(16.4 / 1.8), 51),
        (at(3), approx(43.5 / 1.375), 93),
    ]


def test_detects_spikes_more_than_ten_deviations_from_median(spark):
    values = [9] * 12 + [10] * 3 + [11] * 10 + [20, 21]
    assert collect_rows(quality.detect_spikes(series(spark, enumerate(values)))) == [
        (1, at(26), 21, 10, 1, 11)
    ]


def test_flatline_requires_six_consecutive_hours(spark):
    values = dict.fromkeys(range(6), 7) | dict.fromkeys([6, 7, 8, 9, 10, 12, 13], 8)
    assert collect_rows(quality.detect_flatlines(series(spark, values))) == [
        (1, at(0), at(5), 6, 7)
    ]


def test_annual_summary_excludes_days_with_too_few_hours(spark):
    readings_df = make_full_day_readings(spark, {1: range(1, 51)}).union(
        series(spark, {2400 + hour: 900 for hour in range(17)})
    )
    assert collect_rows(summaries.summarise_years(readings_df)) == [
        (1, 2024, 50, 25.5, 49, 15)
    ]


def test_pollution_episode_ends_at_threshold_or_missing_day(spark):
    result_df = summaries.find_pollution_episodes(
        make_full_day_readings(spark, {1: [36, 50, 35, 40, None, 41]})
    )
    assert collect_rows(result_df) == [
        (1, day(0), day(1), 2, 50),
        (1, day(3), day(3), 1, 40),
        (1, day(5), day(5), 1, 41),
    ]


def test_pollution_event_spans_only_adjacent_grid_cells(spark):
    sites_df = sites(
        spark, site(1, 1.0, 1.0, 1), site(2, 1.125, 1.125, 2), site(3, 1.375, 1.0, 3)
    )
    readings_df = make_full_day_readings(spark, {1: [40, 5], 2: [5, 60], 3: [5, 50]})
    expected = [(day(0), 8, 8, day(1), 2, 60), (day(1), 11, 8, day(1), 1, 50)]
    assert (
        collect_rows(regions.detect_pollution_events(readings_df, sites_df)) == expected
    )


def test_availability_counts_sensor_in_service_from_first_to_last_hour(spark):
    readings_df = hourly(
        spark,
        [reading(1, at(0)), reading(1, at(2)), reading(2, at(1)), reading(2, at(1.5))],
    )
    result_df = coverage.compute_network_availability(
        readings_df, TimeRange(at(0), at(3))
    )
    assert collect_rows(result_df) == [
        (at(0), 1, 1, 100),
        (at(1), 2, 1, 50),
        (at(2), 1, 1, 100),
        (at(3), 0, 0, None),
    ]


def test_monthly_completeness_includes_gap_months(spark):
    result_df = coverage.compute_monthly_completeness(
        series(spark, {0: 1, 0.5: 1, 1: -1, 2: NAN, 24 * 60: 1})
    )
    assert collect_rows(result_df) == [
        (1, day(0), 2, 744, approx(200 / 744)),
        (1, day(31), 0, 696, 0),
        (1, day(60), 1, 744, approx(100 / 744)),
    ]


def test_neighbour_agreement_uses_only_overlapping_days(spark):
    sites_df = sites(
        spark, site(1, 1.0, 1.0, 1), site(2, 1.05, 1.0, 2), site(3, 1.2, 1.0, 3)
    )
    readings_df = make_full_day_readings(
        spark, {1: [1, 2, 3, 4, 5, 99], 2: [2, 1, 4, 3, 10], 3: [1, 2, 3, 4, 5]}
    )
    assert collect_rows(
        neighbours.compute_neighbour_agreement(readings_df, sites_df)
    ) == [approx((1, 2, 5, 1.8, 18 / 500**0.5))]


def test_active_sensors_are_filtered_by_recency_and_ranked_by_row_count(spark):
    last_seen = {
        1: "2024-01-01T00:00:00Z",
        2: "2023-12-31T16:00:00-08:00",
        3: "2023-12-31T23:59:59Z",
        4: "unknown",
    }
    sites_df = sites(
        spark,
        *(
            site(n, 35.0, -120.0, 10 * n, datetime_last={"utc": utc})
            for n, utc in last_seen.items()
        ),
    )
    result_df = get_active_sensors(
        sites_df, hourly(spark, [reading(20, at(0))]), at(days=7), timedelta(days=7)
    )
    assert collect_rows(result_df, "position", "sensor_id", "count_records") == [
        (1, 20, 1),
        (2, 10, 0),
    ]


def test_bounding_box_includes_edges_and_excludes_zero_coordinates(spark):
    sites_df = sites(
        spark,
        site(1, 1.0, 2.0, 5, 5),
        site(2, 0.5, 0.5, (6, "o3")),
        site(3, 0.0, 1.0, 7),
    )
    boxes_df = make_df(
        spark,
        schemas.REGION_BOXES,
        [("a", -1.0, 1.0, -1.0, 2.0), ("b", 5.0, 6.0, 5.0, 6.0)],
    )
    assert collect_rows(count_sites_per_box(sites_df, boxes_df)) == [
        ("a", 2, 2, 1),
        ("b", 0, 0, 0),
    ]


def test_run_stats_count_each_run_once(spark):
    entries = (
        (0, None, "RUNNING", None),
        (0, 1, "SUCCESS", 7),
        (2, 5, "FAILED", 9),
        (6, None, "RUNNING", None),
    )
    assert collect_rows(runs.compute_run_stats(ledger(spark, *entries))) == [
        ("load", day(0), 3, 1, 1, 1, 7, 7200)
    ]


def test_overlap_uses_end_time_for_closed_runs_and_one_day_for_open_runs(spark):
    entries = [
        (0, 2, "SUCCESS", 0),
        (1, 2, "SUCCESS", 0),
        *((start, None, "RUNNING", None) for start in (2, 2.5, 27)),
    ]
    actual = collect_rows(
        runs.find_overlapping_runs(ledger(spark, *entries)),
        "start_time",
        "busy_until",
        "earlier_unclosed",
    )
    assert actual == [(at(1), at(2), False), (at(2.5), None, True)]


def test_infers_narrowest_compatible_type_per_column(spark):
    lines = [
        "a,b,c,d_local,e,f",
        "1,1,2024-01-01T00:00Z,2024-01-01T00:00Z,1,",
        "-2,2.5,,,x,",
        "cut,line",
    ]
    result_df = infer_types(
        make_df(
            spark,
            schemas.CSV_LINES,
            [("file", n, line) for n, line in enumerate(lines, 1)],
        )
    )
    expected = [
        (2, "bigint"),
        (2, "double"),
        (1, "timestamp"),
        (1, "string"),
        (2, "string"),
        (0, "string"),
    ]
    assert [
        row[1:]
        for row in collect_rows(result_df, "position", "n_values", "detected_type")
    ] == expected


def test_no_level_shift_for_constant_sensors_when_network_membership_changes(spark):
    readings_df = make_full_day_readings(
        spark, {1: [5] * 30, 2: [8] * 20, 3: [None] * 15 + [40] * 15}
    )
    assert trends.detect_level_shifts(readings_df).isEmpty()


def test_detects_recalibration_shift_despite_shared_weather_signal(spark):
    baseline = [3, 9, 20, 6] * 5
    recalibrated = [
        level if day_index < 12 else 2 * level + 1
        for day_index, level in enumerate(baseline)
    ]
    shift_row, *_ = collect_rows(
        trends.detect_level_shifts(
            make_full_day_readings(spark, {1: recalibrated, 2: baseline, 3: baseline})
        )
    )
    assert shift_row == (1, 20, day(12), approx(math.log(2)), approx(1))


def test_raw_comparison_aligns_window_to_reading_at_half_hour_offset(spark):
    measurements = [
        (0.25, 90, 9),
        (0.5, 90, 8),
        (0.5, 2, 9),
        (0.5, 1, 9),
        (1.25, 6, 9),
        (1.4, -1, 9),
        (1.5, 90, 9),
    ]
    raw_df = make_df(
        spark,
        schemas.MEASUREMENTS,
        [reading(1, at(h), value, received_at=at(r)) for h, value, r in measurements],
    )
    assert collect_rows(
        quality.compare_with_raw(series(spark, {0.5: 5, 3: 5}), raw_df)
    ) == [(1, at(0.5), 5, 2, 4, 1)]


def test_interpolation_weights_by_inverse_squared_distance_across_antimeridian(spark):
    sites_df = sites(
        spark, site(1, 10.1, 180.0, 1), site(2, 9.8, -180.0, 2), site(3, 10.3, 180.0, 3)
    )
    grid_df = neighbours.interpolate_daily_grid(
        make_full_day_readings(spark, {1: [10], 2: [20], 3: [99]}), sites_df
    )
    node_rows = collect_rows(
        grid_df.filter("grid_y = 100 AND grid_x = -1800"),
        "n_sites",
        "nearest_km",
        "estimate",
    )
    assert node_rows == [approx((2, 6371 * math.radians(0.1), 12))]
    assert {grid_x for (grid_x,) in collect_rows(grid_df, "grid_x")} == {
        1798,
        1799,
        -1800,
        -1799,
        -1798,
    }


def test_build_site_hours_pivots_pollutants_and_overwrites_on_rerun(spark, sandbox):
    sites_df = sites(spark, *[site(1, 1.0, None, 1, 1, (2, "pm10"))] * 2)
    rows = [
        reading(1, at(0), 1.0),
        reading(1, at(0.5), 3.0),
        reading(2, at(0), 7.0, pollutant="o3"),
        reading(9, at(0)),
    ]
    assert (
        build_site_hours(series(spark, {2000: 1}), sites_df, sandbox.table("wide")) == 0
    )
    assert build_site_hours(hourly(spark, rows), sites_df, sandbox.table("wide")) == 1
    expected = (1, at(0), "Site 1", "US", 1.0, None, 3, 2.0, None, 7.0, None, "2024-01")
    assert collect_rows(spark.table(sandbox.table("wide"))) == [expected]
