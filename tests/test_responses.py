"""Tests for parsing and pagination of landed API responses. The malformed bodies are synthetic test data."""

from __future__ import annotations

import json
from collections import Counter
from contextlib import suppress
from random import Random

import pytest

from airtally import schemas
from airtally.operators import paging
from airtally.plans import land
from airtally.sources.responses import (
    NO_FIELDS,
    parse_bodies,
    read_readings,
    report_unusable,
)
from tests.builders import (
    at,
    make_api_entry,
    page,
    reading,
    responses,
    collect_rows,
    site,
    collect_values,
)

HOURLY_ENTRY = make_api_entry(at(0))


@pytest.mark.parametrize(
    "record", [NO_FIELDS, schemas.READING_RECORD], ids=["counted", "decoded"]
)
def test_parse_bodies_accepts_only_complete_json_objects(spark, record):
    valid = [
        "{}",
        ' {"results": null}\n',
        '{"results": 5}',
        '{"results": [{"value": "high"}]}',
        '{"results": [3]}',
    ]
    malformed = [
        "",
        "null",
        "[]",
        '"text"',
        '{"results": [{}',
        '{"results": []} {}',
        "{'results': []}",
        "{}}",
    ]
    malformed += [
        '{"results": [{"value": NaN}]}',
        '{"results": [{"value": "high"}]',
        '{"results": [{},]}',
    ]
    malformed += [
        '{"results": [{"value": 1}]}, "x": 1',
        "{}, {}",
        '{}], "x": [{}',
        '"{}"',
        '{"a": "\\x"}',
    ]
    responses_df = responses(
        spark, *(page(1, 1, body=body) for body in valid + malformed)
    )
    problem_by_body = dict(
        collect_rows(parse_bodies(responses_df, record), "body", "problem")
    )
    assert problem_by_body == dict.fromkeys(valid) | dict.fromkeys(
        malformed, "malformed"
    )


def test_entry_is_flattened_to_reading_columns(spark):
    readings_df = read_readings(responses(spark, page(7, 1, make_api_entry(at(3), 12))))
    assert collect_rows(readings_df, *schemas.READING_COLUMNS) == [
        tuple(reading(7, at(3), 12.0).values())
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    responses_df = responses(
        spark,
        page(
            1,
            1,
            HOURLY_ENTRY | {"value": "high"},
            HOURLY_ENTRY | {"parameter": 5},
            "text",
            HOURLY_ENTRY,
        ),
    )
    assert collect_rows(
        read_readings(responses_df),
        "position",
        "value",
        "pollutant",
        "datetime_from_utc",
    ) == [
        (1, None, "pm25", at(0)),
        (2, 1.0, None, at(0)),
        (3, None, None, None),
        (4, 1.0, "pm25", at(0)),
    ]
    assert collect_values(paging.audit_fetches(responses_df), "n_records") == [4]


def test_non_numeric_values_are_parsed_as_null(spark):
    values = [
        "1.5",
        '"2.5"',
        "3e0",
        "true",
        '"1d"',
        '"NaN"',
        '"Infinity"',
        '""',
        "[1]",
        '{"value": 1}',
    ]
    body = (
        '{"a": 1, "a": 2, "results": ['
        + ", ".join(f'{{"value": {value}}}' for value in values)
        + "]}"
    )
    parsed_rows = collect_rows(
        read_readings(responses(spark, page(1, 1, body=body))), "position", "value"
    )
    assert [value for _, value in parsed_rows] == [1.5, 2.5, 3.0, *[None] * 7]


def test_fuzzed_responses_are_rejected_or_match_audit_row_counts(spark, sandbox):
    rng = Random(1)
    valid_body = json.dumps(
        {"a": [1], "results": [{"value": 1, "parameter": {"name": "x"}}, {}, 7]}
    )
    splice_ranges = (
        sorted(rng.choices(range(len(valid_body) + 1), k=2)) for _ in range(3000)
    )
    fragments = ("", "", ",", "}", "]", '"', "true", '"a": 2, ', "[]", "{}", " x")
    bodies = [
        valid_body[:start]
        + rng.choice(fragments)
        + valid_body[rng.choice([start, end]) :]
        for start, end in splice_ranges
    ]

    def count_results(body):
        with suppress(AttributeError, ValueError):
            return (
                len(results)
                if isinstance(results := json.loads(body).get("results"), list)
                else 0
            )

    responses_df = responses(
        spark, *(page(sensor_id, 1, body=body) for sensor_id, body in enumerate(bodies))
    )
    row_counts = Counter(
        collect_values(
            land.flatten_hourly_responses(responses_df, sandbox.table("rejects")),
            "sensor_id",
        )
    )
    rejected_ids = set(
        collect_values(spark.table(sandbox.table("rejects")), "sensor_id")
    )
    for sensor_id, n_records in collect_rows(
        paging.audit_fetches(responses_df), "sensor_id", "n_records"
    ):
        expected = count_results(bodies[sensor_id])
        assert (sensor_id in rejected_ids) == (expected is None), bodies[sensor_id]
        assert row_counts[sensor_id] == n_records == (expected or 0), bodies[sensor_id]


def test_ingest_seq_preserves_page_order_for_oversized_pages(spark):
    readings_df = read_readings(
        responses(spark, page(1, 1, *[{}] * 2500), page(1, 2, {}, {}))
    )
    assert [page for _, page in collect_rows(readings_df, "ingest_seq", "page")] == [
        1
    ] * 2500 + [2] * 2


def test_stop_reason_is_reported_per_fetch(spark):
    responses_df = responses(
        spark,
        *(
            page(1, 1, HOURLY_ENTRY),
            page(1, 2, HOURLY_ENTRY, HOURLY_ENTRY),
            page(1, 3),
            page(1, 4, HOURLY_ENTRY),
        ),
        *(page(2, 1, HOURLY_ENTRY), page(2, 2, status=500), page(2, 3, HOURLY_ENTRY)),
        *(
            page(3, 1, status=429),
            page(3, 1, HOURLY_ENTRY),
            page(3, 1, HOURLY_ENTRY, HOURLY_ENTRY),
            page(3, 3, HOURLY_ENTRY),
        ),
        *(page(4, page_number, HOURLY_ENTRY) for page_number in range(1, 7)),
        page(5, 1, body='{"results": ['),
    )
    stop_reasons_df = paging.get_stop_reasons(
        paging.get_page_status(responses_df, page_cap=4), page_cap=4
    )
    assert collect_rows(stop_reasons_df.drop("extract_id")) == [
        (1, 2, 3, "complete", None),
        (2, 1, 1, "failed", 2),
        (3, 1, 1, "missing", 2),
        (4, 4, 4, "page_cap", None),
        (5, 0, 0, "failed", 1),
    ]


def test_unusable_responses_are_reported_and_rejected_once(spark, sandbox, caplog):
    responses_df = responses(
        spark,
        page(1, 1, HOURLY_ENTRY),
        page(1, 2, HOURLY_ENTRY, status=500),
        page(1, 3, body="{"),
    )
    assert report_unusable(responses_df) == {"failed": 1, "malformed": 1}
    assert "unusable responses" in caplog.text

    for _ in range(2):
        readings_df = land.flatten_hourly_responses(
            responses_df, sandbox.table("rejects")
        )
    assert collect_values(readings_df, "response_id") == [1]
    assert collect_rows(
        spark.table(sandbox.table("rejects")), "response_id", "problem"
    ) == [(2, "failed"), (3, "malformed")]


def test_store_site_listings_preserves_nested_fields(spark, sandbox):
    site_record = site(1, 35.0, -120.0, 10, (11, "o3"))
    listing_page = page(
        None,
        1,
        site_record | {"datetimeLast": {"utc": "u", "local": "l"}},
        endpoint="locations",
    )
    stored_df = land.store_site_listings(
        responses(spark, listing_page), sandbox.table("sites")
    )
    expected = (
        {"response_id": 1, "position": 1}
        | site_record
        | {"datetime_last": {"utc": "u", "local": "l"}}
    )
    assert stored_df.toArrow().to_pylist() == [expected]
