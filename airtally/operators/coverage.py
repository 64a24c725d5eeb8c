"""Sensor data completeness, gap detection and network availability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.config import BACKFILL_RANGE, MAX_PAGES, Selection, TimeRange
from airtally.functions.numbers import is_finite, percent, total
from airtally.functions.times import SECONDS_PER_HOUR, utc_day, utc_hour_of_day
from airtally.operators.arrivals import has_sensor_hour_key, union_by_name
from airtally.operators.paging import get_page_status
from airtally.operators.ranking import with_global_row_number
from airtally.operators.sites import select_sensor_ids

# Window partition size, in hours, for the running count of in-service sensors. The count restarts in each block.
_BLOCK_HOURS = 4096


def presence_pct(observations: Column, time_range: TimeRange) -> Column:
    """Return observations as a percentage of the whole hours in the range. Duplicates can push it above 100."""
    return percent(observations, F.lit(time_range.whole_hours))


def sensor_coverage(
    hourly: DataFrame, time_range: TimeRange = BACKFILL_RANGE
) -> DataFrame:
    """Build the missingness report for stored readings, ranking sensors by descending observation count.

    Any row with a local start time counts as an observation, even if its value is invalid or it is out of range.
    """
    by_sensor = hourly.filter(F.col("sensor_id").isNotNull()).groupBy("sensor_id")
    return _build_ranked_report(
        by_sensor.agg(F.count("datetime_from_local").alias("observations")), time_range
    )


def regional_coverage(
    sites: DataFrame,
    responses: DataFrame,
    selection: Selection = Selection(),
    time_range: TimeRange = BACKFILL_RANGE,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Build the missingness report for the selected sensors directly from their raw response pages."""
    local_start_schema = "period struct<datetimeFrom: struct<local: string>>"
    observations = F.array_size(F.array_compact("results.period.datetimeFrom.local"))
    sensors = select_sensor_ids(sites, selection)
    pages = get_page_status(
        responses, max_pages, sensors, local_start_schema, observations=observations
    ).filter("read")
    return _build_ranked_report(
        pages.groupBy("sensor_id").agg(F.sum("observations").alias("observations")),
        time_range,
    )


def compute_monthly_completeness(
    hourly: DataFrame, time_range: TimeRange = BACKFILL_RANGE
) -> DataFrame:
    """Compute the percentage of hours with a finite value per sensor and month.

    Empty months between a sensor's first and last month are included. Rows count if they start on a UTC day
    that overlaps the range.
    """
    days = _build_daily_hour_bitmaps(hourly.filter(is_finite(F.col("value"))))
    days = days.filter(
        F.col("day").between(
            utc_day(F.lit(time_range.start)), utc_day(F.lit(time_range.end))
        )
    )
    months = days.groupBy("sensor_id", F.trunc("day", "month").alias("month")).agg(
        F.sum(F.bit_count("hours")).alias("present")
    )
    next_month = F.lead("month").over(Window.partitionBy("sensor_id").orderBy("month"))
    n_empty_months = F.coalesce(
        F.months_between(next_month, "month").cast("int") - 1, F.lit(0)
    )
    month_start = F.add_months("month", F.col("step"))
    return (
        months.withColumn("empty_after", n_empty_months)
        .withColumn("step", F.explode(F.sequence(F.lit(0), "empty_after")))
        .select(
            "sensor_id",
            month_start.alias("month_start"),
            F.when(F.col("step") == 0, F.col("present"))
            .otherwise(0)
            .alias("hours_present"),
            (F.dayofmonth(F.last_day(month_start)) * 24)
            .cast("bigint")
            .alias("hours_expected"),
        )
        .withColumn("completeness_pct", percent("hours_present", "hours_expected"))
    )


def find_gaps(hourly: DataFrame) -> DataFrame:
    """Return each gap between a sensor's reported clock hours as a time range to refetch."""
    days = _build_daily_hour_bitmaps(hourly).select(
        "sensor_id", "day", _bitmap_to_epoch_hours().alias("present")
    )
    previous_last_hour = F.lag(F.array_max("present")).over(
        Window.partitionBy("sensor_id").orderBy("day")
    )
    first_missing = F.coalesce(F.get("present", F.col("index") - 1), "last_before") + 1
    return (
        days.withColumn("last_before", previous_last_hour)
        .select("*", F.posexplode("present").alias("index", "hour"))
        .filter(F.col("hour") > first_missing)
        .select(
            "sensor_id",
            F.timestamp_seconds(first_missing * SECONDS_PER_HOUR).alias("gap_start"),
            F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("gap_end"),
            (F.col("hour") - first_missing).alias("missing_hours"),
        )
    )


def compute_network_availability(
    hourly: DataFrame, time_range: TimeRange = BACKFILL_RANGE
) -> DataFrame:
    """Count the reporting and in-service sensors for every clock hour in the range.

    A sensor is in service from its first reported hour to its last. To avoid exploding that interval into hours,
    the count is a running sum of start and end events, with one start event per block that the interval spans.
    """
    first, last = (
        int(bound.timestamp() // SECONDS_PER_HOUR)
        for bound in (time_range.start, time_range.end)
    )
    reported = _build_daily_hour_bitmaps(hourly).select(
        "sensor_id", F.explode(_bitmap_to_epoch_hours()).alias("hour")
    )
    reporting_counts = reported.groupBy("hour").agg(F.count("*").alias("n_reporting"))

    def block_id(hour_col: str) -> Column:
        return F.floor(F.col(hour_col) / _BLOCK_HOURS)

    intervals = (
        reported.groupBy("sensor_id")
        .agg(
            F.greatest(F.min("hour"), F.lit(first)).alias("since"),
            F.least(F.max("hour"), F.lit(last)).alias("until"),
        )
        .filter("since <= until")
    )
    start_events = intervals.withColumn(
        "block", F.explode(F.sequence(block_id("since"), block_id("until")))
    ).select(
        "block",
        F.greatest("since", F.col("block") * _BLOCK_HOURS).alias("hour"),
        F.lit(1).alias("enters"),
    )
    end_events = intervals.select(
        F.col("until").alias("hour"), F.lit(1).alias("leaves")
    )
    calendar = hourly.sparkSession.range(first, last + 1).toDF("hour")
    hourly_counts = (
        union_by_name(calendar, reporting_counts, start_events, end_events)
        .filter(F.col("hour").between(first, last))
        .groupBy("hour")
        .agg(*(total(name).alias(name) for name in ("enters", "leaves", "n_reporting")))
    )
    running_count = F.sum(F.col("enters") - F.col("leaves")).over(
        Window.partitionBy(block_id("hour")).orderBy("hour")
    )
    return hourly_counts.select(
        F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
        (running_count + F.col("leaves")).alias("n_in_service"),
        "n_reporting",
    ).withColumn("availability_pct", percent("n_reporting", "n_in_service"))


def _build_ranked_report(
    observation_counts: DataFrame, time_range: TimeRange
) -> DataFrame:
    report = observation_counts.withColumns(
        {
            "max_expected": F.lit(time_range.whole_hours).cast("bigint"),
            "presence_pct": presence_pct(F.col("observations"), time_range),
        }
    )
    return with_global_row_number(report, [F.desc("observations"), "sensor_id"])


def _build_daily_hour_bitmaps(hourly: DataFrame) -> DataFrame:
    """Return one row per sensor and UTC ``day``, with an ``hours`` bitmap of the reported clock hours.

    Partial aggregation removes duplicates before the shuffle, which moves one row per day instead of per hour.
    """
    hour_bit = F.call_function(
        "shiftleft", F.lit(1), utc_hour_of_day("datetime_from_utc")
    )
    days = hourly.filter(has_sensor_hour_key()).groupBy(
        "sensor_id", utc_day("datetime_from_utc").alias("day")
    )
    return days.agg(F.bit_or(hour_bit).alias("hours"))


def _bitmap_to_epoch_hours() -> Column:
    """Decode a bitmap from ``_build_daily_hour_bitmaps`` into a sorted array of hours since the epoch."""
    midnight = F.unix_date("day").cast("bigint") * 24
    return F.filter(
        F.sequence(midnight, midnight + 23),
        lambda _, index: F.bit_get("hours", index) == 1,
    )
