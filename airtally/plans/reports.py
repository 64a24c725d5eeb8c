"""Build and refresh report tables derived from the readings."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.balance import semi_join
from airtally.config import PM25, POLLUTANTS
from airtally.functions.numbers import total
from airtally.functions.times import utc_day
from airtally.operators.arrivals import has_sensor_hour_key, get_valid_readings
from airtally.operators.estimates import build_daily_sensor_sketches
from airtally.operators.regions import region_report
from airtally.operators.site_hours import site_hours, find_unlisted_sensors
from airtally.operators.summaries import daily_summary, summarise_days
from airtally.plans import layouts
from airtally.schemas import READING_KEY
from airtally.scratch import Scratch
from airtally.sources.partitions import Period
from airtally.sources.tables import Layout, Table

log = logging.getLogger(__name__)


def build_daily_summary(hourly: DataFrame, table: str) -> DataFrame:
    """Overwrite ``table`` with the daily summary of all stored readings and return its contents."""
    return overwrite_table(
        daily_summary(hourly).withColumn("refreshed", F.lit(False)),
        table,
        layouts.DAILY_SUMMARY,
    )


def refresh_daily_summary(
    readings_table: str, staged: DataFrame, table: str
) -> DataFrame:
    """Recompute the sensor-days affected by a push, regardless of age, and return the summary table.

    Aggregates come only from the readings table, so refreshes are idempotent and can run in any order. Raises
    ``ValueError`` if that table is missing a sensor-hour from ``staged``. ``refreshed`` flags days with a reading
    added since the bulk load.
    """
    spark = staged.sparkSession
    day_col = utc_day("datetime_from_utc").alias("utc_day")
    summary_table = Table(spark, table, layouts.DAILY_SUMMARY).ensure()
    staged_keys = staged.filter(has_sensor_hour_key()).select(*READING_KEY)
    candidate_rows = (
        Table(spark, readings_table, layouts.READINGS).footprint(staged_keys).near
    )
    if not staged_keys.subtract(candidate_rows.select(*READING_KEY)).isEmpty():
        raise ValueError(
            f"push the staged readings to {readings_table} before refreshing {table}"
        )

    affected_rows = semi_join(
        candidate_rows.select("*", day_col), staged_keys.select("sensor_id", day_col)
    )
    readings = get_valid_readings(affected_rows, is_new=F.col("loaded_by").isNotNull())
    with Scratch(spark) as scratch:
        summary_table.upsert(
            scratch.snapshot(
                summarise_days(readings, F.bool_or("is_new").alias("refreshed"))
            )
        )
    return summary_table.read()


def build_site_hours(
    hourly: DataFrame,
    sites: DataFrame,
    table: str,
    pollutants: Sequence[str] = POLLUTANTS,
) -> int:
    """Overwrite ``table`` with one row per site and hour, pivoted by pollutant and partitioned by month.

    Returns the number of readings excluded because no site lists their sensor. Per-sensor counts of those
    readings are written to ``<table>_unlisted``.
    """
    pivoted = site_hours(hourly, sites, pollutants)
    overwrite_table(
        pivoted,
        table,
        Layout(
            pivoted.schema.toNullable().toDDL(), splits=(Period("month", "hour_start"),)
        ),
    )
    unlisted = overwrite_table(
        find_unlisted_sensors(hourly, sites, pollutants),
        layouts.unlisted_sensors_table_name(table),
        layouts.SENSOR_COUNTS,
    )
    if n_excluded := unlisted.agg(total("n_readings")).first()[0]:
        log.warning(
            "%s leaves out %d readings of sensors that no site lists", table, n_excluded
        )
    return n_excluded


def build_region_report(
    hourly: DataFrame,
    sites: DataFrame,
    boxes: DataFrame,
    table: str,
    pollutant: str = PM25,
) -> DataFrame:
    """Overwrite ``table`` with monthly, yearly and overall aggregates per region and return its contents."""
    return overwrite_table(
        region_report(hourly, sites, boxes, pollutant), table, layouts.REGION_REPORT
    )


def build_daily_sketches(hourly: DataFrame, table: str) -> DataFrame:
    """Overwrite ``table`` with one distinct-count sketch of reporting sensors per day and return its contents."""
    return overwrite_table(
        build_daily_sensor_sketches(hourly), table, layouts.DAILY_SKETCHES
    )


def overwrite_table(df: DataFrame, name: str, spec: Layout) -> DataFrame:
    """Overwrite the named table with ``df``, creating it if it does not exist, and return its contents."""
    table = Table(df.sparkSession, name, spec).ensure()
    table.replace(df)
    return table.read()
