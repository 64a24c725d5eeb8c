"""Timestamp parsing and bucketing. All expressions are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.config import TimeRange

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_DATETIME_MINUTE_PATTERN = _DATE_PATTERN + r"T\d{2}:\d{2}"
_SECONDS_PATTERN = r":\d{2}(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or a UTC offset, returning null for anything else.

    A plain cast would accept a bare year or a timestamp without a time zone, but reject one without seconds.
    """
    return (
        F.when(
            text.rlike(
                rf"^{_DATETIME_MINUTE_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"^{_DATETIME_MINUTE_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
            F.regexp_replace(text, f"^{_DATETIME_MINUTE_PATTERN}", "$0:00"),
        )
        .try_cast("timestamp")
    )


def parse_bound(text: Column) -> Column:
    """Parse a request's time bound, treating a naive timestamp as UTC and a bare date as midnight UTC."""
    return parse_instant(
        F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .when(
            text.rlike(rf"^{_DATETIME_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?\z"),
            F.concat(text, F.lit("Z")),
        )
        .otherwise(text)
    )


def format_utc(
    instant: Column | str, pattern: str = "yyyy-MM-dd'T'HH:mm:ss'Z'"
) -> Column:
    """Format a timestamp in UTC, by default as ISO-8601 with second precision."""
    # Use ``to_csv`` because, unlike ``date_format``, it accepts an explicit time zone.
    return F.when(
        F.isnotnull(instant),
        F.to_csv(F.struct(instant), {"timestampFormat": pattern, "timeZone": "UTC"}),
    )


def from_micros(micros: int | None) -> datetime | None:
    """Convert collected ``unix_micros`` to a UTC datetime. Collecting a timestamp directly gives a naive datetime."""
    return (
        None
        if micros is None
        else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)
    )


def parse_date_prefix(text: Column) -> Column:
    """Parse the leading date of an ISO-8601 string without time zone conversion; null if there is none."""
    return F.when(text.rlike(f"^{_DATE_PATTERN}"), F.substring(text, 1, 10)).try_cast(
        "date"
    )


def written_time(text: Column) -> Column:
    """Parse the leading wall-clock time of an ISO-8601 string as ``timestamp_ntz``; null if there is none."""
    return F.when(
        text.rlike(f"^{_DATETIME_MINUTE_PATTERN}{_SECONDS_PATTERN}"),
        F.substring(text, 1, 19),
    ).try_cast("timestamp_ntz")


def in_time_range(instant: Column, time_range: TimeRange) -> Column:
    """Check whether a timestamp is within ``time_range``. Bounds are inclusive, and unset bounds are ignored."""
    condition = F.lit(True)
    if time_range.start:
        condition &= instant >= F.lit(time_range.start)
    if time_range.end:
        condition &= instant <= F.lit(time_range.end)
    return condition


def time_bucket_index(instant: Column | str, seconds: int) -> Column:
    """Return the index of a timestamp's bucket, counting buckets of length ``seconds`` from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / seconds)


def time_bucket_start(instant: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or other bucket of length ``seconds``."""
    return F.timestamp_seconds(time_bucket_index(instant, seconds) * seconds)


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(instant) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_hour_of_day(instant: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(time_bucket_index(instant, SECONDS_PER_HOUR), 24).cast("int")


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(
        time_bucket_index(instant, SECONDS_PER_DAY).cast("int")
    )


def utc_month_start(instant: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(utc_day(instant), "month")


def period_labels(day: Column | str, *patterns: str) -> Column:
    """Return an array of rollup period labels for a date: one per date pattern, plus ``all``."""
    return F.array(*(F.date_format(day, pattern) for pattern in patterns), F.lit("all"))
