"""Fetch pages from the remote API on the executors, within its shared rate limit."""

from __future__ import annotations

import json
import os
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from itertools import islice
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import schemas
from airtally.config import MAX_PAGES, PAGE_SIZE, REQUEST_PAUSE_SECONDS
from airtally.session import register_pickle_by_value
from airtally.sources.responses import HOURS

register_pickle_by_value(__name__)

# Rate limit response headers, keyed by the column that stores each one.
QUOTA_HEADERS = {
    "rate_limit": "X-RateLimit-Limit",
    "rate_remaining": "X-RateLimit-Remaining",
    "rate_reset": "X-RateLimit-Reset",
}

# An hourly fetch that reaches the page cap continues as ``<extract_id>~<new start time>``.
CONTINUED = "~"

_RESPONSES_PER_BATCH = 100
_LANDED = pa.schema(
    {
        "response_id": pa.int64(),
        "extract_id": pa.string(),
        "endpoint": pa.string(),
        "sensor_id": pa.int64(),
        "page": pa.int32(),
        "status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
        **dict.fromkeys(QUOTA_HEADERS, pa.int32()),
        "fetched_at": pa.timestamp("us", tz="UTC"),
    }
)


@dataclass(frozen=True)
class ApiResponse:
    """An HTTP response from the API, with any status code."""

    status: int
    body: str
    headers: Mapping[str, str] = field(default_factory=dict)


# Takes a path and query parameters. Raises ``OSError`` if no response is received.
Transport = Callable[[str, Mapping[str, object]], ApiResponse]


@dataclass(frozen=True)
class HttpTransport:
    """Sends GET requests to paths under ``base_url``.

    The API key is read from an environment variable on each executor, so it never appears in a query plan,
    a serialized task or a log. It is not forwarded on redirects.
    """

    base_url: str
    key_variable: str = "AIRTALLY_API_KEY"
    timeout_seconds: float = 60.0

    def __call__(self, path: str, params: Mapping[str, object]) -> ApiResponse:
        url = f"{self.base_url.rstrip('/')}/{path}?{urlencode(params)}"
        request = Request(url, headers={"Accept": "application/json"})
        if api_key := os.environ.get(self.key_variable):
            request.add_unredirected_header("X-API-Key", api_key)
        try:
            response = urlopen(request, timeout=self.timeout_seconds)
        except HTTPError as error:
            response = error
        with response:
            return ApiResponse(
                response.status,
                response.read().decode("utf-8", "replace"),
                dict(response.headers),
            )


@dataclass(frozen=True)
class ApiConfig:
    """Connection, rate limit and retry settings for the API.

    Tasks are independent but share one quota, so requests are distributed over a fixed number of staggered
    workers (``lanes``) that together send one request per ``pause_seconds``. A page is tried up to ``attempts``
    times if the response is throttled, a server error, truncated or missing. Keep speculative execution
    off, since a duplicate task would double that worker's request rate.
    """

    transport: Transport
    lanes: int = 4
    pause_seconds: float = REQUEST_PAUSE_SECONDS
    attempts: int = 3
    page_size: int = PAGE_SIZE
    page_cap: int = MAX_PAGES
    clock: Callable[[], float] = time.time
    sleep: Callable[[float], None] = time.sleep


def build_sensor_requests(fetches_df: DataFrame, endpoint: str) -> DataFrame:
    """Build requests from rows of ``extract_id``, ``sensor_id`` and optional ISO bounds ``date_from``, ``date_to``."""
    params = _build_arguments_map(
        datetime_from=F.col("date_from"), datetime_to=F.col("date_to")
    )
    resume_cols = {"first_page"}.intersection(fetches_df.columns)
    return fetches_df.select(
        "extract_id",
        F.lit(endpoint).alias("endpoint"),
        "sensor_id",
        params,
        *resume_cols,
    )


def build_listing_request(
    spark: SparkSession, extract_id: str, endpoint: str, **filters: str | None
) -> DataFrame:
    """Build the request for a listing that is not sensor-specific: ``locations``, ``countries`` or ``parameters``."""
    return spark.range(1, numPartitions=1).select(
        F.lit(extract_id).alias("extract_id"),
        F.lit(endpoint).alias("endpoint"),
        F.lit(None).cast("bigint").alias("sensor_id"),
        _build_arguments_map(**{name: F.lit(value) for name, value in filters.items()}),
    )


def fetch_pages(
    requests: DataFrame, service: ApiConfig, first_response_id: int = 1
) -> DataFrame:
    """Paginate through each request, starting at its ``first_page`` if given, and return one row per attempt.

    A request stops at an empty page or when retries are exhausted, without affecting other requests. An hourly
    request that reaches the page cap continues as a new fetch from the end of the latest period received. Every
    evaluation of the result calls the API again, so write it out before using it.
    """
    if "first_page" not in requests.columns:
        requests = requests.withColumn("first_page", F.lit(1))
    fetch_partition = partial(
        _run_worker, service=service, first_response_id=first_response_id
    )
    return requests.repartition(service.lanes).mapInArrow(
        fetch_partition, schemas.API_PAGES
    )


class _RateLimitedWorker:
    """Sends one task's requests sequentially, within its share of the rate limit."""

    def __init__(self, service: ApiConfig, worker_id: int) -> None:
        self._service = service
        self._interval = service.pause_seconds * service.lanes
        self._next_turn = service.clock() + service.pause_seconds * (worker_id + 1)

    def responses(self, request: dict) -> Iterator[dict]:
        metadata = {
            name: request[name] for name in ("extract_id", "endpoint", "sensor_id")
        }
        path = request["endpoint"]
        if request["sensor_id"] is not None:
            path = f"sensors/{request['sensor_id']}/{path}"

        params = dict(request["arguments"])
        page = request["first_page"]
        failures = 0
        while failures < self._service.attempts:
            response = self._send(
                path,
                params | {"limit": self._service.page_size, "page": page},
                failures,
            )
            yield metadata | {"page": page} | response
            results = _parse_results(response)
            if results is None and _is_retryable(response.get("status")):
                failures += 1
            elif not results:
                return
            elif request["endpoint"] != HOURS or page < self._service.page_cap:
                page, failures = page + 1, 0
            elif start := _get_next_start(results, params.get("datetime_from")):
                metadata["extract_id"] = (
                    metadata["extract_id"].partition(CONTINUED)[0] + CONTINUED + start
                )
                params["datetime_from"], page, failures = start, 1, 0
            else:
                return

    def _send(self, path: str, params: dict, failures: int) -> dict:
        service = self._service
        backoff = self._interval * (2**failures - 1)
        service.sleep(max(0.0, self._next_turn + backoff - service.clock()))
        sent_at = service.clock()
        self._next_turn = sent_at + self._interval
        row = {"fetched_at": datetime.fromtimestamp(sent_at, UTC)}
        try:
            response = service.transport(path, params)
        except (OSError, HTTPException) as error:
            return row | {"error": f"{type(error).__name__}: {error}"}

        quota = _parse_rate_limit_headers(response.headers)
        if response.status == 429 or quota["rate_remaining"] == 0:
            self._next_turn = max(
                self._next_turn, service.clock() + (quota["rate_reset"] or 0)
            )
        return row | quota | {"status": response.status, "body": response.body}


def _run_worker(
    batches: Iterator[pa.RecordBatch], service: ApiConfig, first_response_id: int
) -> Iterator[pa.RecordBatch]:
    worker_id = TaskContext.get().partitionId()
    worker = _RateLimitedWorker(service, worker_id)
    responses = (
        response
        for batch in batches
        for request in batch.to_pylist()
        for response in worker.responses(request)
    )
    responses_with_ids = (
        response
        | {"response_id": first_response_id + index * service.lanes + worker_id}
        for index, response in enumerate(responses)
    )
    while rows := list(islice(responses_with_ids, _RESPONSES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _LANDED)


def _build_arguments_map(**params: Column) -> Column:
    params_map = F.create_map(
        *(col for name, value in params.items() for col in (F.lit(name), value))
    )
    return F.map_filter(
        params_map.cast("map<string, string>"), lambda _, value: value != ""
    ).alias("arguments")


def _parse_results(response: dict) -> list | None:
    """Return the ``results`` list of a response, or ``None`` if the response failed or is malformed."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    if response.get("status") != 200:
        return None
    try:
        body = json.loads(response["body"], parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    if not isinstance(body, dict):
        return None
    return body["results"] if isinstance(body.get("results"), list) else []


def _get_next_start(records: list, start: str | None) -> str | None:
    """Return the latest period end in ``records``, or ``None`` if none has a parseable end after ``start``."""

    def parse_utc(text: str) -> datetime:
        timestamp = datetime.fromisoformat(text)
        return timestamp.replace(
            microsecond=0, tzinfo=timestamp.tzinfo or UTC
        ).astimezone(UTC)

    end_times = []
    for record in records:
        with suppress(KeyError, TypeError, ValueError):
            end_times.append(parse_utc(record["period"]["datetimeTo"]["utc"]))
    with suppress(TypeError, ValueError):
        end_times = [end for end in end_times if end > parse_utc(start)]
    return f"{max(end_times):%Y-%m-%dT%H:%M:%SZ}" if end_times else None


def _is_retryable(status: int | None) -> bool:
    """Return whether an unusable response with this status should be retried."""
    return status in (None, 200, 429) or status >= 500


def _parse_rate_limit_headers(headers: Mapping[str, str]) -> dict[str, int | None]:
    normalized_headers = {
        name.lower(): value.strip() for name, value in headers.items()
    }
    raw_values = {
        column: normalized_headers.get(header.lower(), "")
        for column, header in QUOTA_HEADERS.items()
    }
    return {
        column: int(text) if text.isdecimal() and len(text) < 10 else None
        for column, text in raw_values.items()
    }
