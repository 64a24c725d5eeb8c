"""Ingest raw API responses into a landing table and parse them.

Responses are persisted before they are processed, so downstream jobs never need to call the API again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.config import SAVE_INTERVAL, Selection
from airtally.functions.times import format_utc, parse_instant
from airtally.operators import paging
from airtally.operators.arrivals import first_per_key, last_per_key, union_by_name
from airtally.operators.extracts import plan_gap_refetches
from airtally.operators.ranking import iter_batches
from airtally.operators.sites import build_sensor_catalog
from airtally.plans import layouts
from airtally.schemas import READING_RECORD
from airtally.scratch import checkpoint, new_scratch_path
from airtally.session import jointly_overridden
from airtally.sources import responses as bodies
from airtally.sources.service import (
    CONTINUED,
    ApiConfig,
    fetch_pages,
    build_listing_request,
    build_sensor_requests,
)
from airtally.sources.tables import Table

log = logging.getLogger(__name__)

# With one open writer per extract, a task streams responses to disk instead of buffering them all for a sort.
# Spark falls back to a sort-based write once a task reaches this many open files.
_LANDING_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class FetchError(RuntimeError):
    """Raised when a listing page fails or no request succeeds. The responses are still persisted."""


def land(
    requests: DataFrame, landing_table: Table, service: ApiConfig, last_id: int
) -> int:
    """Send ``requests``, append all responses (including failures) with IDs after ``last_id``, and return the last ID."""
    with jointly_overridden(landing_table.spark, _LANDING_SETTINGS):
        metrics = landing_table.append(
            fetch_pages(requests, service, last_id + 1),
            F.max("response_id").alias("last_id"),
        )
    return metrics["last_id"] or last_id


def ingest_site_listing(
    spark: SparkSession,
    extract_id: str,
    table: str,
    service: ApiConfig,
    selection: Selection = Selection(),
) -> None:
    """Ingest the site listing for the selected country and pollutant. Raises ``FetchError`` if any page fails."""
    request = build_listing_request(
        spark,
        extract_id,
        bodies.LOCATIONS,
        country=selection.country,
        parameters=selection.pollutant,
    )
    _ingest_single_batch(request, table, service)


def ingest_catalog(
    spark: SparkSession, extract_id: str, table: str, service: ApiConfig
) -> None:
    """Ingest all pages of the countries and parameters endpoints. Raises ``FetchError`` if any page fails."""
    requests = (
        build_listing_request(spark, extract_id, endpoint)
        for endpoint in (bodies.COUNTRIES, bodies.PARAMETERS)
    )
    _ingest_single_batch(union_by_name(*requests), table, service)


def ingest_measurements(fetches: DataFrame, table: str, service: ApiConfig) -> None:
    """Ingest raw measurements for each row of ``extract_id``, ``sensor_id``, ``date_from`` and ``date_to``.

    Logs a warning for each failed page, and raises ``FetchError`` if all requests fail.
    """
    _ingest_single_batch(
        build_sensor_requests(_deduplicate_fetches(fetches), bodies.MEASUREMENTS),
        table,
        service,
    )


def ingest_hourly_pages(
    fetches: DataFrame,
    table: str,
    service: ApiConfig,
    save_interval: int | None = SAVE_INTERVAL,
) -> dict[str, int]:
    """Ingest all hourly pages for each row of ``extract_id``, ``sensor_id``, ``date_from`` and ``date_to``.

    Responses are saved after every ``save_interval`` fetches, or once at the end if it is ``None``.
    Duplicate fetches are dropped, those already complete in the table are skipped, and interrupted ones
    resume where they stopped. Returns fetch counts by stop reason.
    Logs a warning for each incomplete fetch, and raises ``FetchError`` if no request has succeeded.
    """
    landing_table = Table(fetches.sparkSession, table, layouts.RESPONSES).ensure()
    fetches = checkpoint(
        _deduplicate_fetches(fetches).withColumn("endpoint", F.lit(bodies.HOURS))
    )
    if not fetches.filter(F.col("extract_id").contains(CONTINUED)).isEmpty():
        raise ValueError(
            f"{CONTINUED!r} marks the continuation of a fetch, and cannot be part of an extract_id"
        )
    partitions = landing_table.partitions_of(fetches)
    last_id = _get_max_response_id(landing_table)

    pending = _build_next_requests(
        _get_fetch_progress(fetches, landing_table.read(partitions), service.page_cap)
    )
    for batch_number, batch in enumerate(
        iter_batches(pending, paging.FETCH_KEY, save_interval), 1
    ):
        last_id = land(batch, landing_table, service, last_id)
        log.info("landed batch %d of fetches in %s", batch_number, table)
    return _count_by_stop_reason(
        checkpoint(
            _get_fetch_progress(
                fetches, landing_table.read(partitions), service.page_cap
            )
        )
    )


def refetch_gaps(
    hourly: DataFrame,
    extract_id: str,
    table: str,
    service: ApiConfig,
    save_interval: int | None = SAVE_INTERVAL,
) -> dict[str, int]:
    """Refetch every gap in the stored readings. Each range is ingested as ``<extract_id>/<range start>``."""
    ranges = plan_gap_refetches(hourly, service.page_size)
    ranges = ranges.withColumns(
        {bound: format_utc(bound) for bound in ("date_from", "date_to")}
    )
    fetches = ranges.withColumn(
        "extract_id", F.concat_ws("/", F.lit(extract_id), "date_from")
    )
    return ingest_hourly_pages(fetches, table, service, save_interval)


def read_hourly_responses(
    spark: SparkSession, table: str, extract_id: str
) -> DataFrame:
    """Read the hourly responses for an extract and its continuations, without scanning other extracts' files."""
    landing_table = Table(spark, table, layouts.RESPONSES)
    responses = landing_table.read(
        landing_table.partitions_of(
            build_listing_request(spark, extract_id, bodies.HOURS)
        )
    )
    return responses.filter(F.substring_index("extract_id", CONTINUED, 1) == extract_id)


def discover_sensors(
    responses: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Build the catalog of selected sensors from the ingested site listings. Invalid responses are reported."""
    bodies.report_unusable(bodies.filter_by_endpoint(responses, bodies.LOCATIONS))
    return build_sensor_catalog(bodies.read_sites(responses), selection)


def store_site_listings(responses: DataFrame, table: str) -> DataFrame:
    """Overwrite ``table`` with all listed sites, preserving their nested schema. Invalid responses are reported."""
    bodies.report_unusable(bodies.filter_by_endpoint(responses, bodies.LOCATIONS))
    listings = Table(responses.sparkSession, table, layouts.SITE_LISTINGS).ensure()
    listings.replace(bodies.read_sites(responses))
    return listings.read()


def flatten_hourly_responses(responses: DataFrame, rejects_table: str) -> DataFrame:
    """Flatten hourly responses into readings, quarantining invalid responses in ``rejects_table``."""
    spark = responses.sparkSession
    is_invalid = F.col("problem").isNotNull()
    parsed = bodies.parse_bodies(
        bodies.filter_by_endpoint(responses, bodies.HOURS), READING_RECORD
    )
    # Give each invalid response one null placeholder reading, so a single pass yields both readings and rejects.
    reject_columns = {
        "refused": F.when(is_invalid, F.struct(*responses.columns, "problem")),
        "results": F.when(is_invalid, F.array(F.lit(None))).otherwise(F.col("results")),
    }
    flattened = bodies.flatten_readings(parsed.withColumns(reject_columns), "refused")
    scratch_path = new_scratch_path(spark)
    flattened.write.parquet(scratch_path)
    flattened = spark.read.schema(flattened.schema).parquet(scratch_path)
    rejects = Table(spark, rejects_table, layouts.REJECTED_RESPONSES).ensure()
    rejects.append_new(
        flattened.filter("refused.problem IS NOT NULL").select("refused.*")
    )
    return flattened.filter("refused.problem IS NULL").drop("refused")


def _ingest_single_batch(requests: DataFrame, table: str, service: ApiConfig) -> None:
    landing_table = Table(requests.sparkSession, table, layouts.RESPONSES).ensure()
    last_id = _get_max_response_id(landing_table)
    land(requests, landing_table, service, last_id)

    responses = landing_table.read(landing_table.partitions_of(requests)).filter(
        F.col("response_id") > last_id
    )
    outcomes = checkpoint(paging.get_request_outcomes(responses))
    for request in (
        outcomes.filter("lost")
        .select("page", "endpoint", "sensor_id", "last_status")
        .toLocalIterator()
    ):
        log.warning("lost page %d of %s, sensor %s: status %s", *request)
    if (
        failure := paging.summarise_run_outcomes(outcomes)
        .filter(F.col("reason") != paging.SOME_LOST)
        .first()
    ):
        raise FetchError(
            f"{failure.endpoint}: {failure.reason}; the last HTTP status was {failure.last_http_status}"
        )


def _get_max_response_id(landing_table: Table) -> int:
    return landing_table.read().agg(F.max("response_id")).first()[0] or 0


def _get_fetch_progress(
    fetches: DataFrame, responses: DataFrame, page_cap: int
) -> DataFrame:
    """Join each fetch to its latest ingested ``part``, with that part's stop reason and ``reached`` timestamp."""
    join_keys = list(paging.FETCH_KEY)
    end_times = F.transform(
        "results.period.datetimeTo.utc", lambda text: parse_instant(text)
    )
    max_end_time = F.when(F.col("page") == page_cap, F.array_max(end_times))
    record_schema = "period struct<datetimeTo: struct<utc: string>>"
    pages = checkpoint(
        paging.get_page_status(
            responses, page_cap, record=record_schema, reached=max_end_time
        )
    )
    parts = (
        paging.get_stop_reasons(pages, page_cap)
        .join(
            pages.groupBy(*join_keys).agg(
                format_utc(F.max("reached")).alias("reached")
            ),
            join_keys,
        )
        .join(
            responses.groupBy(*join_keys).agg(
                F.max_by("status", "response_id").alias("last_status")
            ),
            join_keys,
        )
        .withColumns(
            {
                "part": F.col("extract_id"),
                "extract_id": F.substring_index("extract_id", CONTINUED, 1),
            }
        )
    )
    return fetches.join(last_per_key(parts, join_keys, ["part"]), join_keys, "left")


def _build_next_requests(progress: DataFrame) -> DataFrame:
    """Build the requests needed to start, resume or continue each incomplete fetch."""
    next_part = F.concat("extract_id", F.lit(CONTINUED), "reached")
    should_continue = (F.col("stop_reason") == paging.CAPPED) & (
        next_part > F.col("part")
    )
    part = F.when(should_continue, next_part).otherwise(
        F.coalesce("part", "extract_id")
    )
    date_from = F.when(
        part.contains(CONTINUED), F.substring_index(part, CONTINUED, -1)
    ).otherwise(F.col("date_from"))
    first_page = F.when(F.col("stop_reason").isNull() | should_continue, 1).otherwise(
        F.col("resume_page")
    )
    pending = progress.withColumns(
        {"extract_id": part, "date_from": date_from, "first_page": first_page}
    )
    return build_sensor_requests(
        pending.filter(F.col("first_page").isNotNull()), bodies.HOURS
    )


def _count_by_stop_reason(progress: DataFrame) -> dict[str, int]:
    incomplete = progress.filter(F.col("stop_reason") != paging.COMPLETE)
    for fetch in incomplete.select(
        "sensor_id", "part", "pages_read", "stop_reason", "last_status"
    ).toLocalIterator():
        log.warning(
            "sensor %s of %s is cut short after %d pages: %s, status %s", *fetch
        )
    first_page_failed = F.expr(
        f"stop_reason = '{paging.FAILED}' AND pages_read = 0 AND part = extract_id"
    )
    all_failed, status = progress.agg(
        F.bool_and(first_page_failed), F.mode("last_status")
    ).first()
    if all_failed:
        raise FetchError(
            f"{bodies.HOURS}: {paging.ALL_LOST}; the most frequent HTTP status was {status}"
        )
    return dict(progress.groupBy("stop_reason").count().collect())


def _deduplicate_fetches(fetches: DataFrame) -> DataFrame:
    date_columns = ("date_from", "date_to")
    valid_fetches = fetches.filter(F.col("sensor_id").isNotNull()).select(
        *paging.FETCH_KEY, *date_columns
    )
    return first_per_key(valid_fetches, paging.FETCH_KEY, date_columns)
