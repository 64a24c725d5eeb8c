"""Tests for paginated fetching, using a fake of the remote API."""

from __future__ import annotations

import io
import json
from itertools import pairwise
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext

from airtally.operators import paging
from airtally.operators.extracts import plan_gap_refetches
from airtally.operators.runs import get_current_run_state
from airtally.plans import land, push
from airtally.plans.fetch_runs import close_fetch_runs
from airtally.plans.load import replace_readings
from airtally.sources import service
from airtally.sources.responses import read_countries, read_readings, read_sites
from airtally.sources.service import (
    HttpTransport,
    ApiResponse,
    ApiConfig,
    fetch_pages,
    build_sensor_requests,
)
from tests.builders import (
    at,
    make_api_entry,
    make_df,
    hourly,
    page,
    reading,
    responses,
    collect_rows,
    site,
    make_ticking_clock,
    collect_values,
)
from tests.fake_service import FakeService
from tests.faults import stopped_at

HOURLY_ENTRIES = [make_api_entry(at(hour), hour) for hour in range(5)]
RECORDS = {f"sensors/{sensor_id}/hours": HOURLY_ENTRIES for sensor_id in range(1, 9)}


def fetches(spark, *sensor_ids, date_from=None):
    schema = "extract_id string, sensor_id bigint, date_from string, date_to string"
    return make_df(
        spark, schema, [("ex", sensor_id, date_from, None) for sensor_id in sensor_ids]
    )


def fetch_sorted_responses(spark, fake_api, *sensor_ids, **settings):
    responses_df = fetch_pages(
        build_sensor_requests(fetches(spark, *sensor_ids), "hours"),
        fake_api.service(**settings),
    )
    return sorted(
        responses_df.collect(),
        key=lambda response: (response.sensor_id, response.response_id),
    )


def collect_entry_values(responses_df, page_cap=100):
    return collect_values(
        paging.entries_read(
            responses_df, paging.get_page_status(responses_df, page_cap)
        ),
        "value",
    )


def test_pagination_stops_at_empty_page_and_starts_continuation_at_page_cap(spark):
    assert [
        response.page
        for response in fetch_sorted_responses(spark, FakeService(RECORDS), 1)
    ] == [1, 2, 3, 4]
    page_keys = [
        (response.extract_id, response.page)
        for response in fetch_sorted_responses(
            spark, FakeService(RECORDS), 1, page_cap=2
        )
    ]
    assert page_keys == [
        ("ex", 1),
        ("ex", 2),
        ("ex~2024-01-01T04:00:00Z", 1),
        ("ex~2024-01-01T04:00:00Z", 2),
    ]


def test_ingests_all_120_pages_of_sites_measurements_and_hours(spark, sandbox):
    table = sandbox.table("responses")
    entries = [make_api_entry(at(hour), hour) for hour in range(240)]
    records = {
        "locations": [{"id": n} for n in range(240)],
        "sensors/1/measurements": entries,
        "sensors/1/hours": entries,
    }
    api_config = FakeService(records).service()
    land.ingest_site_listing(spark, "ex", table, api_config)
    land.ingest_measurements(fetches(spark, 1), table, api_config)
    assert land.ingest_hourly_pages(fetches(spark, 1), table, api_config) == {
        "complete": 1
    }

    responses_df = spark.table(table)
    assert (
        read_sites(responses_df).count()
        == read_readings(responses_df, "measurements").count()
        == 240
    )
    assert collect_entry_values(land.read_hourly_responses(spark, table, "ex")) == list(
        range(240)
    )
    assert (
        responses_df.select("response_id").distinct().count()
        == responses_df.count()
        == 3 * 121
    )


def test_fetch_resumes_from_failed_continuation_or_previous_page_cap(spark, sandbox):
    table = sandbox.table("responses")
    continuation_id = "ex~2024-01-01T04:00:00Z"
    capped_pages = [
        page(sensor_id, n + 1, *HOURLY_ENTRIES[2 * n : 2 * n + 2])
        for sensor_id in (1, 2)
        for n in (0, 1)
    ]
    responses(
        spark, *capped_pages, page(2, 1, extract_id=continuation_id, status=500)
    ).write.saveAsTable(table)
    assert land.ingest_hourly_pages(
        fetches(spark, 1, 2), table, FakeService(RECORDS).service(page_cap=2)
    ) == {"complete": 2}
    assert collect_entry_values(spark.table(table), page_cap=2) == sorted(
        [*range(5)] * 2
    )


def test_failed_listing_persists_responses_before_raising(spark, sandbox):
    failing_api = FakeService(
        {"locations": [{"id": n} for n in range(4)]},
        {("locations", 2): [ApiResponse(403, "")]},
    )
    with pytest.raises(land.FetchError, match="listing_lost.* 403"):
        land.ingest_site_listing(
            spark, "ex", sandbox.table("responses"), failing_api.service()
        )
    assert collect_rows(spark.table(sandbox.table("responses")), "page", "status") == [
        (1, 200),
        (2, 403),
    ]


def test_pull_warns_per_failed_sensor_and_raises_if_all_fail(spark, sandbox, caplog):
    tables = [sandbox.table(name) for name in ("responses", "readings", "ledger")]
    clock = make_ticking_clock()

    def run_pull(*failing_sensor_ids):
        failing_api = FakeService(
            RECORDS,
            {
                (f"sensors/{sensor_id}/hours", 1): [ApiResponse(401, "")]
                for sensor_id in failing_sensor_ids
            },
        )
        push.pull_and_push(
            fetches(spark, 1, 2).select("sensor_id"),
            failing_api.service(),
            *tables,
            clock,
        )

    run_pull(2)
    assert "sensor 2 of pull_and_push" in caplog.text and "sensor 1 " not in caplog.text
    with pytest.raises(land.FetchError, match="401"):
        run_pull(1, 2)
    runs_df = get_current_run_state(spark.table(tables[2]))
    assert collect_rows(runs_df, "status", "rows_inserted") == [
        ("FAILED", None),
        ("SUCCESS", 5),
    ]


def test_close_fetch_runs_sets_status_from_failed_pages_and_is_idempotent(
    spark, sandbox
):
    responses_df = responses(
        spark,
        *(
            page(1, 1, status=500, extract_id="retried"),
            page(1, 1, extract_id="retried"),
        ),
        *(page(1, 1), page(2, 1, body="{"), page(2, 2, status=None)),
        page(1, 1, status=401, extract_id="refused"),
        *(
            page(
                None,
                page_number,
                status=200 * page_number,
                endpoint="countries",
                extract_id=None,
            )
            for page_number in (1, 2)
        ),
    )
    ledger_table = sandbox.table("ledger")
    warnings_table = sandbox.table("warnings")
    for _ in range(2):
        result = close_fetch_runs(responses_df, ledger_table, warnings_table)

    assert collect_rows(
        result.runs,
        "extract_id",
        "status",
        "reason",
        "n_lost",
        "n_sensors_warned",
        "last_http_status",
    ) == [
        (None, "FAILED", "listing_lost", 1, 0, 400),
        ("ex", "SUCCESS", "some_lost", 2, 1, None),
        ("refused", "FAILED", "all_lost", 1, 1, 401),
        ("retried", "SUCCESS", None, 0, 0, None),
    ]
    assert (
        collect_values(result.failed, "error_message")[0]
        == "all_lost; the last HTTP status was 401"
    )
    assert (spark.table(ledger_table).count(), spark.table(warnings_table).count()) == (
        8,
        4,
    )


def test_every_attempt_is_recorded_and_sensor_failures_are_isolated(spark):
    faults = {
        ("sensors/1/hours", 1): [
            TimeoutError("no answer"),
            ApiResponse(200, '{"results": ['),
        ],
        ("sensors/2/hours", 2): [ApiResponse(500, "")] * 9,
        ("sensors/3/hours", 1): [ApiResponse(404, "")],
    }
    attempts = fetch_sorted_responses(spark, FakeService(RECORDS, faults), 1, 2, 3)
    assert [
        (response.sensor_id, response.page, response.status) for response in attempts
    ] == [
        *[
            (1, 1, None),
            (1, 1, 200),
            (1, 1, 200),
            (1, 2, 200),
            (1, 3, 200),
            (1, 4, 200),
        ],
        *[(2, 1, 200), (2, 2, 500), (2, 2, 500), (2, 2, 500)],
        (3, 1, 404),
    ]
    assert (attempts[0].error, attempts[2].rate_limit, attempts[2].rate_remaining) == (
        "TimeoutError: no answer",
        60,
        None,
    )
    assert len({response.response_id for response in attempts}) == len(attempts)


def test_parallel_workers_respect_global_rate_limit(spark):
    fetch_times = sorted(
        response.fetched_at
        for response in fetch_sorted_responses(
            spark, FakeService(RECORDS), *range(1, 9), lanes=4
        )
    )
    assert len(fetch_times) == 32
    assert min(
        (later - earlier).total_seconds() for earlier, later in pairwise(fetch_times)
    ) == pytest.approx(1.2)


def test_throttled_worker_waits_for_rate_limit_reset(spark):
    throttled_response = ApiResponse(
        429, "", {"X-RateLimit-Remaining": "0", "X-RateLimit-Reset": "45"}
    )
    first, second, *_ = fetch_sorted_responses(
        spark, FakeService(RECORDS, {("sensors/1/hours", 1): [throttled_response]}), 1
    )
    assert (second.fetched_at - first.fetched_at).total_seconds() >= 45


def test_ingestion_resumes_after_interruption(spark, sandbox):
    table = sandbox.table("responses")
    fetches_df = fetches(spark, 1, 2, 2, 3, None, date_from="2024-01-01")
    failing_api = FakeService(RECORDS, {("sensors/2/hours", 3): [ApiResponse(503, "")]})
    with stopped_at(land, "land", call=2):
        land.ingest_hourly_pages(
            fetches_df, table, failing_api.service(attempts=1), save_interval=2
        )
    for _ in range(2):
        land.ingest_hourly_pages(fetches_df, table, FakeService(RECORDS).service())

    responses_df = spark.table(table)
    successful_pages = [
        (sensor_id, page_number, 200)
        for sensor_id in (1, 2, 3)
        for page_number in (1, 2, 3, 4)
    ]
    assert collect_rows(responses_df, "sensor_id", "page", "status") == sorted(
        [*successful_pages, (2, 3, 503)]
    )
    assert collect_values(
        paging.get_stop_reasons(paging.get_page_status(responses_df)), "rows_read"
    ) == [5, 5, 5]
    request_params = json.loads(responses_df.filter("page = 1").first().body)["asked"]
    assert request_params == {"datetime_from": "2024-01-01", "limit": 2, "page": 1}


def test_task_retry_does_not_duplicate_pages(spark, sandbox):
    fake_api = FakeService({"sensors/1/hours": HOURLY_ENTRIES * 30})

    def flaky_transport(path, params):
        if params["page"] == 140 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is lost")
        return fake_api(path, params)

    api_config = ApiConfig(
        flaky_transport, lanes=1, pause_seconds=0, page_size=1, page_cap=200
    )
    land.ingest_hourly_pages(fetches(spark, 1), sandbox.table("responses"), api_config)
    assert collect_values(spark.table(sandbox.table("responses")), "page") == list(
        range(1, 152)
    )


def test_worker_writes_responses_incrementally_while_fetching(spark, sandbox):
    table = sandbox.table("responses")
    tables_dir = Path(sandbox.path("tables"))

    def transport(path, params):
        # 60 MB of synthetic responses, far more than can be buffered between the fetch worker and the writer.
        if params["page"] <= 600:
            return ApiResponse(200, '{"results":[{}]}'.ljust(100_000))
        return ApiResponse(
            200, json.dumps({"writing": any(tables_dir.rglob("*.parquet"))})
        )

    land.ingest_measurements(
        fetches(spark, 1), table, ApiConfig(transport, lanes=1, pause_seconds=0)
    )
    assert collect_values(spark.table(table), "page") == list(range(1, 602))
    assert collect_values(spark.table(table).filter("page = 601"), "body") == [
        '{"writing": true}'
    ]


def test_listings_and_measurements_are_paginated(spark, sandbox):
    table = sandbox.table("responses")
    records = {
        "locations": [
            site(site_id, 35.0, -120.0, 10 * site_id) for site_id in (1, 2, 3)
        ],
        "countries": [{"id": 1, "code": "US"}],
        "sensors/1/measurements": HOURLY_ENTRIES,
    }
    api_config = FakeService(records).service()
    land.ingest_site_listing(spark, "ex", table, api_config)
    land.ingest_catalog(spark, "ex", table, api_config)
    land.ingest_measurements(fetches(spark, 1), table, api_config)

    responses_df = spark.table(table)
    assert collect_values(land.discover_sensors(responses_df), "sensor_id") == [
        10,
        20,
        30,
    ]
    assert collect_values(read_countries(responses_df), "code") == ["US"]
    assert read_readings(responses_df, "measurements").count() == 5
    assert (
        json.loads(
            responses_df.filter("endpoint = 'locations' and page = 1").first().body
        )["asked"]["country"]
        == "US"
    )


def test_incremental_run_fetches_from_each_sensor_watermark(spark, sandbox):
    table = replace_readings(
        hourly(spark, [reading(1, at(2), 99.0)]), sandbox.table("readings")
    ).name
    job_args = (
        FakeService(RECORDS).service(),
        sandbox.table("responses"),
        table,
        sandbox.table("ledger"),
    )
    run = push.pull_and_push(
        fetches(spark, 1, 2).select("sensor_id"),
        *job_args,
        make_ticking_clock(),
        default_from=at(4),
    )

    assert (run.rows_inserted, run.source_start_time, run.source_end_time) == (
        3,
        at(3),
        at(5),
    )
    assert collect_rows(spark.table(table), "sensor_id", "value") == [
        (1, 3.0),
        (1, 4.0),
        (1, 99.0),
        (2, 4.0),
    ]
    first_pages = collect_rows(
        spark.table(sandbox.table("responses")).filter("page = 1"), "sensor_id", "body"
    )
    requested_start_times = [
        json.loads(body)["asked"]["datetime_from"] for _, body in first_pages
    ]
    assert requested_start_times == ["2024-01-01T03:00:00Z", "2024-01-01T04:00:00Z"]


def test_refetch_plan_matches_actual_request_counts(spark, sandbox):
    readings_df = hourly(
        spark,
        [reading(1, at(hour)) for hour in set(range(40)) - {1, 2, 7, 20, 30, 31, 32}],
    )
    api_config = FakeService(
        {"sensors/1/hours": [make_api_entry(at(hour)) for hour in range(40)]}
    ).service(page_size=4)
    land.refetch_gaps(readings_df, "holes", sandbox.table("responses"), api_config)

    plan = collect_rows(plan_gap_refetches(readings_df, page_size=4).drop("sensor_id"))
    assert plan == [
        (at(1), at(8), 3, 3),
        (at(20), at(21), 1, 2),
        (at(30), at(33), 3, 2),
    ]
    request_counts = collect_rows(
        spark.table(sandbox.table("responses")).groupBy("extract_id").count()
    )
    assert [n_requests for _, n_requests in request_counts] == [
        n_pages for *_, n_pages in plan
    ]


def test_http_transport_sends_api_key_and_returns_error_responses(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        raise HTTPError(
            request.full_url,
            429,
            "Too Many Requests",
            {"X-RateLimit-Reset": "9"},
            io.BytesIO(b"slow"),
        )

    # The API key and URL are dummy values.
    monkeypatch.setenv("AIRTALLY_API_KEY", "not-a-real-key")
    monkeypatch.setattr(service, "urlopen", fake_urlopen)
    response = HttpTransport("https://air.example/v1/")(
        "sensors/1/hours", {"datetime_from": "2024-01-01T00:00+01:00"}
    )

    assert response == ApiResponse(429, "slow", {"X-RateLimit-Reset": "9"})
    assert (
        sent_requests[0].full_url
        == "https://air.example/v1/sensors/1/hours?datetime_from=2024-01-01T00%3A00%2B01%3A00"
    )
    assert sent_requests[0].unredirected_hdrs == {"X-api-key": "not-a-real-key"}
