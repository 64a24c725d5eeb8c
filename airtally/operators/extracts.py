"""Planning extract time ranges and auditing the returned data against them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.balance import broadcast_if_small, semi_join
from airtally.config import BACKFILL_RANGE, PAGE_SIZE, Selection, TimeRange
from airtally.functions.times import (
    SECONDS_PER_HOUR,
    format_utc,
    in_time_range,
    parse_bound,
    seconds_between,
)
from airtally.operators.coverage import find_gaps
from airtally.operators.series import merge_intervals
from airtally.operators.sites import select_sensor_ids


def filter_readings(
    hourly: DataFrame,
    sites: DataFrame,
    selection: Selection = Selection(),
    time_range: TimeRange = BACKFILL_RANGE,
) -> DataFrame:
    """Return the selected sensors' stored rows that start within the time range, unchanged."""
    rows_in_range = hourly.filter(in_time_range(F.col("datetime_from_utc"), time_range))
    return semi_join(rows_in_range, select_sensor_ids(sites, selection)).select(
        *hourly.columns
    )


def plan_fetches(
    sensors: DataFrame, extract_id: str, time_range: TimeRange = BACKFILL_RANGE
) -> DataFrame:
    """Build an API fetch request for each sensor over the given time range."""
    bounds = {"date_from": time_range.start, "date_to": time_range.end}
    formatted_bounds = (
        format_utc(F.lit(bound).cast("timestamp")).alias(name)
        for name, bound in bounds.items()
    )
    return sensors.select(
        F.lit(extract_id).alias("extract_id"), "sensor_id", *formatted_bounds
    )


def get_incremental_watermarks(
    sensors: DataFrame, hourly: DataFrame, default_from: datetime = BACKFILL_RANGE.start
) -> DataFrame:
    """Return each sensor's next fetch start: the end of its latest stored period, or ``default_from`` if none."""
    watermarks = hourly.groupBy("sensor_id").agg(
        F.max("datetime_to_utc").alias("stored_until")
    )
    return (
        sensors.select("sensor_id")
        .distinct()
        .join(watermarks, "sensor_id", "left")
        .select(
            "sensor_id",
            F.coalesce("stored_until", F.lit(default_from)).alias("date_from"),
            F.col("stored_until").isNotNull().alias("has_history"),
        )
    )


def plan_gap_refetches(hourly: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the time ranges needed to backfill every gap in the sensors' data, with the request count for each.

    ``n_pages`` assumes the API has every hour in the range, both bounds included, and counts the empty page that
    ends pagination. Every range incurs that extra request, so gaps up to ``page_size`` hours apart are merged.
    """
    gaps = find_gaps(hourly).toDF("sensor_id", "start", "end", "weight")
    n_hours = seconds_between("start", "end") / SECONDS_PER_HOUR + 1
    return merge_intervals(gaps, ["sensor_id"], page_size * SECONDS_PER_HOUR).select(
        "sensor_id",
        F.col("start").alias("date_from"),
        F.col("end").alias("date_to"),
        F.col("weight").alias("missing_hours"),
        (F.ceil(n_hours / page_size) + 1).alias("n_pages"),
    )


def audit_staged_ranges(staged: DataFrame, requests: DataFrame) -> DataFrame:
    """Count each extract's staged rows as undated, before, after or inside its optional bounds."""
    bounds = _select_request_bounds(requests)
    start = F.col("datetime_from_utc")
    range_status = (
        F.when(start.isNull(), "undated")
        .when(start < F.col("from_utc"), "before")
        .when(start > F.col("to_utc"), "after")
        .otherwise("inside")
    )
    counts = (
        staged.join(broadcast_if_small(bounds, row_weight=2), "extract_id")
        .groupBy("extract_id")
        .agg(
            *(
                F.count_if(range_status == name).alias(f"n_{name}")
                for name in ("undated", "before", "after", "inside")
            )
        )
    )
    return bounds.join(counts, "extract_id", "left").fillna(0)


def _select_request_bounds(requests: DataFrame) -> DataFrame:
    from_utc = parse_bound(F.col("date_from"))
    to_utc = parse_bound(F.col("date_to"))
    return requests.select(
        "extract_id", from_utc.alias("from_utc"), to_utc.alias("to_utc")
    )
