"""Expressions that build job IDs and extract names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.functions.times import format_utc, parse_date_prefix


def job_id(start_time: Column) -> Column:
    """Build a ``job_yyyyMMdd_HHmmss`` ID from a run's start time in UTC."""
    return F.concat(F.lit("job_"), format_utc(start_time, "yyyyMMdd_HHmmss"))


def extract_name(
    prefix: Column, region: Column, date_from: Column, date_to: Column
) -> Column:
    """Build a ``prefix_region_yyyyMMdd_to_yyyyMMdd`` name, using ``open`` for a missing or invalid date."""

    def format_bound(bound: Column) -> Column:
        return F.coalesce(
            F.date_format(parse_date_prefix(bound), "yyyyMMdd"), F.lit("open")
        )

    return F.concat_ws(
        "_", prefix, region, format_bound(date_from), F.lit("to"), format_bound(date_to)
    )
