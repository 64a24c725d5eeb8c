"""Tests for column expressions and shared job parameters."""

from __future__ import annotations

import csv
import io
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from airtally.config import BACKFILL_RANGE, Box, TimeRange
from airtally.functions.csv_text import parse_field, split_fields
from airtally.functions.geo import haversine_km
from airtally.functions.names import extract_name, job_id
from airtally.functions.times import (
    format_utc,
    parse_bound,
    parse_instant,
    utc_day,
    utc_hour_of_day,
    written_time,
)
from airtally.operators.air_quality_index import with_aqi
from tests.builders import at, make_df, collect_rows

NOON = datetime(2024, 2, 29, 12, tzinfo=UTC)


def results(spark, column_fn, inputs, dtype="string"):
    """Apply a single-column function to the inputs and return a dict mapping each input to its output."""
    input_df = make_df(spark, f"input {dtype}", [(value,) for value in inputs])
    return dict(collect_rows(input_df.withColumn("output", column_fn(F.col("input")))))


def test_parse_instant_requires_valid_date_time_and_offset(spark):
    valid = [
        "2024-02-29T12:00:00Z",
        "2024-02-29T04:00:00-08:00",
        "2024-02-29T17:30:00.000+0530",
        "2024-02-29T12:00Z",
    ]
    invalid = [
        None,
        "",
        "2024",
        "2024-02-29",
        "2024-02-29T12:00:00",
        "2023-02-29T12:00:00Z",
        "2024-02-29T24:30:00Z",
    ]
    invalid += [
        " 2024-02-29T12:00:00Z",
        "2024-02-29T12:00:00Z\n",
        "2024-02-29T12:00:00 UTC",
    ]
    assert results(spark, parse_instant, valid + invalid) == dict.fromkeys(
        valid, NOON
    ) | dict.fromkeys(invalid)


def test_parse_bound_defaults_to_utc(spark):
    expected = {
        "2024-02-29": NOON.replace(hour=0),
        "2024-02-29T12:00:00": NOON,
        "2024-02-29T13:00:00+01:00": NOON,
        "2024-02-30": None,
        "soon": None,
    }
    assert results(spark, parse_bound, expected) == expected


def test_wall_clock_time_ignores_utc_offset(spark):
    expected = {
        "2024-11-03T01:00:00-07:00": datetime(2024, 11, 3, 1),
        "2024-11-03 01:00:00": None,
    }
    assert results(spark, written_time, expected) == expected


def test_utc_day_and_hour_handle_pre_epoch_timestamps(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    assert results(spark, utc_day, [timestamp], "timestamp") == {
        timestamp: timestamp.date()
    }
    assert results(spark, utc_hour_of_day, [timestamp], "timestamp") == {timestamp: 23}


def test_timestamps_are_formatted_in_utc(spark):
    assert results(spark, format_utc, [NOON, None], "timestamp") == {
        NOON: "2024-02-29T12:00:00Z",
        None: None,
    }
    assert results(spark, job_id, [NOON], "timestamp") == {NOON: "job_20240229_120000"}


def test_extract_name_uses_dates_without_timezone_conversion(spark):
    def build_name(date_to):
        return extract_name(
            F.lit("air"), F.lit("ca"), F.lit("2016-01-01T00:00:00Z"), date_to
        )

    expected = {
        "2025-07-31T23:59:59-08:00": "air_ca_20160101_to_20250731",
        "2025-02-30": "air_ca_20160101_to_open",
        None: "air_ca_20160101_to_open",
    }
    assert results(spark, build_name, expected) == expected


def test_split_fields_round_trips_csv_writer_output(spark):
    rng, expected = Random(0), {}
    for _ in range(2000):
        fields = [
            "".join(rng.choices('a, "\\µ', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        csv.writer(buffer := io.StringIO(), lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = fields
    assert results(spark, split_fields, expected) == expected


def test_split_fields_handles_very_long_quoted_field(spark):
    line = '1,"' + 'a"",' * 100_000 + '",2'
    assert results(spark, split_fields, [line]) == {line: ["1", 'a",' * 100_000, "2"]}


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            "bigint",
            {"+7": 7, "-007": -7, "7.0": None, " 7": None, "9223372036854775808": None},
        ),
        (
            "double",
            {
                "5.": 5.0,
                "-.5": -0.5,
                "1E3": 1000.0,
                "NaN": None,
                "Infinity": None,
                "1d": None,
                ".": None,
            },
        ),
    ],
)
def test_parse_field_casts_strictly(spark, kind, expected):
    assert results(spark, lambda col: parse_field(col, kind), expected) == expected


def test_haversine_distance_across_antimeridian(spark):
    (distance_km,) = (
        spark.range(1)
        .select(haversine_km(*map(F.lit, (0.0, 179.5, 0.0, -179.5))))
        .first()
    )
    assert distance_km == pytest.approx(111.1949266)


def test_aqi_at_breakpoints(spark):
    expected = {0.0: 0, 9.09: 50, 9.1: 51, 12.0: 56, 35.49: 100, 35.5: 101}
    expected |= {55.5: 151, 225.4: 300, 325.4: 500, 500.0: 848}
    levels_df = make_df(spark, "level double", [(level,) for level in expected])
    assert dict(collect_rows(with_aqi(levels_df, "level"), "level", "aqi")) == expected


def test_backfill_range_whole_hours_excludes_partial_hour():
    assert BACKFILL_RANGE.whole_hours == 83_999


@pytest.mark.parametrize(
    "build",
    [
        lambda: Box(south=2, north=1, west=0, east=1),
        lambda: TimeRange(at(2), at(1)),
        lambda: TimeRange(datetime(2024, 1, 1)),
        lambda: TimeRange(at(0)).whole_hours,
    ],
)
def test_invalid_arguments_raise_value_error(build):
    with pytest.raises(ValueError):
        build()
