"""Pagination status and request metrics for ingested API responses.

A fetch is one sensor's hourly pages within one extract. Pages are read from page 1 up to a cap, using the
earliest valid response for each, until one is missing, invalid or empty. A partial page does not end the fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.balance import broadcast_if_small, semi_join
from airtally.config import MAX_PAGES, QUOTA_PER_MINUTE
from airtally.functions.numbers import array_size_or_zero, total
from airtally.functions.times import (
    SECONDS_PER_MINUTE,
    seconds_between,
    time_bucket_start,
)
from airtally.operators.series import with_trailing_sums
from airtally.sources.responses import (
    HOURS,
    LISTING_ENDPOINTS,
    NO_FIELDS,
    filter_by_endpoint,
    parse_bodies,
    read_readings,
)

FETCH_KEY = ("extract_id", "sensor_id")
PAGE_KEY = (*FETCH_KEY, "page")
ENTRY_ORDER = ("response_id", "position")

COMPLETE = "complete"
CAPPED = "page_cap"
FAILED = "failed"
MISSING = "missing"
ALL_LOST = "all_lost"
LISTING_LOST = "listing_lost"
SOME_LOST = "some_lost"


def filter_hourly_responses(responses: DataFrame) -> DataFrame:
    """Return the responses from the hourly endpoint that have a ``sensor_id``."""
    return filter_by_endpoint(responses, HOURS).filter(F.col("sensor_id").isNotNull())


def get_page_status(
    responses: DataFrame,
    page_cap: int = MAX_PAGES,
    only: DataFrame | None = None,
    record: str = NO_FIELDS,
    **metrics: Column,
) -> DataFrame:
    """Return one row per ingested page with the selected ``response_id``, its ``n_entries`` and a ``read`` flag.

    ``only`` filters the fetches by ``sensor_id``, ``extract_id`` or both. ``metrics`` are extra columns
    computed from the selected response's ``results``, parsed with the ``record`` schema.

    Response bodies are reduced to these metrics in the scan stage, so they are never shuffled. A fetch's pages
    outside 1 to ``page_cap`` are grouped into one row with a null page, which bounds the window partition size.
    """
    page = F.when(F.col("page").between(1, page_cap), F.col("page")).alias("page")
    valid_response_id = F.when(F.col("problem").isNull(), F.col("response_id"))
    metrics = {
        "response_id": valid_response_id,
        "n_entries": array_size_or_zero("results"),
        **metrics,
    }
    page_window = Window.partitionBy(*FETCH_KEY).orderBy(F.asc_nulls_last("page"))

    def aggregate_pages(df: DataFrame) -> DataFrame:
        return (
            parse_bodies(df, record)
            .groupBy(*FETCH_KEY, page)
            .agg(
                *(
                    F.min_by(metric, valid_response_id).alias(name)
                    for name, metric in metrics.items()
                )
            )
            .withColumn(
                "read",
                F.count_if(F.col("n_entries") > 0)
                .over(page_window)
                .eqNullSafe(F.col("page")),
            )
        )

    return (
        aggregate_pages(filter_hourly_responses(responses))
        if only is None
        else semi_join(filter_hourly_responses(responses), only, aggregate_pages)
    )


def entries_read(responses: DataFrame, page_status: DataFrame) -> DataFrame:
    """Return the flattened readings from the pages that ``get_page_status`` marked as read."""
    return parse_readings(responses, page_status.filter("read"))


def parse_readings(responses: DataFrame, selected_responses: DataFrame) -> DataFrame:
    """Return flattened readings, parsing only the responses whose ``response_id`` is in ``selected_responses``."""
    response_ids = broadcast_if_small(selected_responses.select("response_id"))
    return read_readings(responses.join(response_ids, "response_id", "left_semi"))


def get_stop_reasons(page_status: DataFrame, page_cap: int = MAX_PAGES) -> DataFrame:
    """Return each fetch's page and row counts, its stop reason, and the page to resume from if it was interrupted."""
    stop_page = F.count_if("read").over(Window.partitionBy(*FETCH_KEY)) + 1
    is_stop_page_valid = F.when(
        F.col("page") == stop_page, F.col("response_id").isNotNull()
    )
    fetches = (
        page_status.withColumn("stop_usable", is_stop_page_valid)
        .groupBy(*FETCH_KEY)
        .agg(
            F.count_if("read").cast("int").alias("pages_read"),
            total(F.when(F.col("read"), F.col("n_entries"))).alias("rows_read"),
            F.bool_or("stop_usable").alias("stop_usable"),
        )
    )
    reason = (
        F.when(F.col("pages_read") == page_cap, CAPPED)
        .when(F.col("stop_usable").isNull(), MISSING)
        .when(F.col("stop_usable"), COMPLETE)
        .otherwise(FAILED)
    )
    return fetches.select(
        *FETCH_KEY,
        "pages_read",
        "rows_read",
        reason.alias("stop_reason"),
        F.when(reason.isin(FAILED, MISSING), F.col("pages_read") + 1).alias(
            "resume_page"
        ),
    )


def get_request_outcomes(responses: DataFrame) -> DataFrame:
    """Return one row per requested page with its last status, flagged as ``lost`` if it has no valid response."""
    return (
        parse_bodies(responses)
        .groupBy("endpoint", *PAGE_KEY)
        .agg(
            F.bool_and(F.col("problem").isNotNull()).alias("lost"),
            F.min("fetched_at").alias("first_sent"),
            F.max("response_id").alias("last_id"),
            F.max_by("status", "response_id").alias("last_status"),
        )
    )


def summarise_run_outcomes(request_outcomes: DataFrame) -> DataFrame:
    """Aggregate ``get_request_outcomes`` output by extract and endpoint. ``reason`` is null if no page was lost."""
    is_lost, n_lost = F.col("lost"), F.col("n_lost")
    reason = (
        F.when(n_lost == F.col("n_requests"), ALL_LOST)
        .when((n_lost > 0) & F.col("endpoint").isin(*LISTING_ENDPOINTS), LISTING_LOST)
        .when(n_lost > 0, SOME_LOST)
    )
    runs = request_outcomes.groupBy("extract_id", "endpoint").agg(
        F.min("first_sent").alias("start_time"),
        F.count("*").alias("n_requests"),
        F.count_if(is_lost).alias("n_lost"),
        F.count_distinct(F.when(is_lost, F.col("sensor_id"))).alias("n_sensors_warned"),
        F.max_by("last_status", F.when(is_lost, F.col("last_id"))).alias(
            "last_http_status"
        ),
    )
    return runs.withColumn("reason", reason)


def audit_fetches(responses: DataFrame) -> DataFrame:
    """Summarise requests, failures, records and remaining quota by extract, endpoint and sensor."""

    def get_latest(column: str) -> Column:
        return F.max_by(column, "response_id")

    def format_latest(column: str) -> Column:
        return F.coalesce(get_latest(column).cast("string"), F.lit("N/A"))

    return (
        parse_bodies(responses)
        .groupBy("extract_id", "endpoint", "sensor_id")
        .agg(
            F.count("*").alias("n_responses"),
            F.count("problem").alias("n_failed"),
            F.sum(array_size_or_zero("results")).alias("n_records"),
            F.min("rate_remaining").alias("min_remaining"),
            get_latest("status").alias("last_status"),
            F.concat_ws(
                "/", format_latest("rate_remaining"), format_latest("rate_limit")
            ).alias("last_quota"),
        )
    )


def summarise_retries(responses: DataFrame) -> DataFrame:
    """Count retried and recovered pages by endpoint and the failure type of the first attempt."""
    failure_type = (
        F.when(F.col("status").isNull(), "no_answer")
        .when(F.col("status") != 200, F.concat(F.lit("http_"), "status"))
        .otherwise(F.col("problem"))
    )
    valid_response_id = F.when(F.col("problem").isNull(), F.col("response_id"))
    return (
        parse_bodies(responses)
        .groupBy("endpoint", *PAGE_KEY)
        .agg(
            F.min_by(failure_type, "response_id").alias("first_failure"),
            F.count("*").alias("n_attempts"),
            seconds_between(
                F.min_by("fetched_at", "response_id"),
                F.min_by("fetched_at", valid_response_id),
            ).alias("wait"),
        )
        .filter(F.col("first_failure").isNotNull())
        .groupBy("endpoint", "first_failure")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if(F.col("n_attempts") > 1).alias("n_retried"),
            F.count("wait").alias("n_recovered"),
            F.avg("wait").alias("mean_seconds_to_recover"),
        )
    )


def compute_quota_usage(
    responses: DataFrame, quota: int = QUOTA_PER_MINUTE
) -> DataFrame:
    """Count requests per clock minute, with the peak count of any 60-second sliding window ending in that minute."""
    counts_by_timestamp = responses.groupBy("fetched_at").agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("status") == 429).alias("n_throttled"),
        F.min("rate_remaining").alias("min_remaining"),
    )
    return (
        with_trailing_sums(
            counts_by_timestamp,
            [],
            "fetched_at",
            SECONDS_PER_MINUTE,
            load=F.col("n_requests"),
        )
        .groupBy(
            time_bucket_start("fetched_at", SECONDS_PER_MINUTE).alias("minute_start")
        )
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_throttled").alias("n_throttled"),
            F.min("min_remaining").alias("min_remaining"),
            F.max("load").alias("peak_load"),
        )
        .withColumn("over_quota", F.col("peak_load") > quota)
    )
