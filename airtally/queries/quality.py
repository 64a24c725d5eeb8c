"""Data quality queries for the stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import quality
from airtally.operators.arrivals import union_by_name
from airtally.plans import layouts, maintain
from airtally.queries import sql_parts as sql
from airtally.queries.sandbox import Sandbox
from airtally.sources.datasets import load


def clean_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored readings into a clean table and a rejects table, and return their union.

    Returns one row per input row. ``reject_reason`` is null for accepted rows.
    """
    table_name = Sandbox(spark).table("clean_readings")
    maintain.clean(load(spark, data_dir, "hourly"), table_name)
    combined = union_by_name(
        spark.table(table_name), spark.table(layouts.rejects_table_name(table_name))
    )
    return combined.select(
        "ingest_seq",
        "sensor_id",
        "datetime_from_utc",
        "value",
        "coverage_pct",
        "reject_reason",
    )


CLEAN_HOURLY_SQL = f"""
SELECT ingest_seq, {sql.KEY_COLUMNS}, CASE WHEN isfinite(h.value) THEN h.value END AS value,
    CASE WHEN isfinite(h.coverage_pct) THEN h.coverage_pct END AS coverage_pct,
    CASE WHEN NOT ({sql.KEY_NOT_NULL}) THEN 'null_key' WHEN h.value IS NULL OR NOT isfinite(h.value) THEN 'null_value'
        WHEN h.value < 0 THEN 'negative_value' WHEN h.coverage_pct < 75 THEN 'low_coverage' END AS reject_reason
FROM hourly h"""


def check_hourly_against_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored hourly means, computed by the API, with the mean of each hour's raw measurements.

    A large ``difference`` suggests a revised hour or missing measurements.
    """
    return quality.compare_with_raw(
        load(spark, data_dir, "hourly"), load(spark, data_dir, "measurements")
    )


CHECK_HOURLY_AGAINST_RAW_SQL = f"""
SELECT {sql.KEY_COLUMNS}, value, count(*) AS n_measurements, avg(raw) AS raw_mean, value - avg(raw) AS difference
FROM {sql.READINGS} JOIN (
    SELECT sensor_id, datetime_from_utc AS taken, value AS raw FROM measurements WHERE {sql.KEY_NOT_NULL} AND {sql.IS_USABLE_VALUE}
    QUALIFY row_number() OVER (PARTITION BY {sql.KEY_COLUMNS} ORDER BY received_at DESC, value DESC) = 1
) USING (sensor_id)
WHERE datetime_from_utc <= taken AND epoch_us(taken) < epoch_us(datetime_from_utc) + 3600000000
GROUP BY {sql.KEY_COLUMNS}, value"""


def timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings with missing or inconsistent values in their four timestamp columns.

    Returns one row per invalid reading, with a flag for each check. A DST transition within the hour is not flagged.
    """
    return quality.find_invalid_timestamps(load(spark, data_dir, "hourly"))


_LOCAL_MISMATCH = " OR ".join(
    f"""(datetime_{bound}_utc IS NOT NULL AND datetime_{bound}_local IS NOT NULL
    AND {sql.parse_timestamp(f"datetime_{bound}_local")} IS DISTINCT FROM datetime_{bound}_utc)"""
    for bound in ("from", "to")
)

TIMESTAMP_AUDIT_SQL = f"""
SELECT ingest_seq, sensor_id,
    datetime_from_utc IS NULL OR datetime_from_local IS NULL OR datetime_to_utc IS NULL OR datetime_to_local IS NULL
        AS missing_time,
    coalesce(datetime_to_utc <> datetime_from_utc + INTERVAL 1 HOUR, false) AS bad_period,
    {_LOCAL_MISMATCH} AS local_mismatch
FROM hourly WHERE missing_time OR bad_period OR local_mismatch"""


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the arrival delay of raw measurements per day.

    Shows how long an hourly mean may keep changing and what watermark delay a streaming query needs.
    """
    return quality.compute_arrival_delays(load(spark, data_dir, "measurements"))


ARRIVAL_DELAYS_SQL = """
SELECT received_at::date AS utc_day, count(*) AS n_measurements, count(*) FILTER (delay < 0) AS n_early,
    count(*) FILTER (delay > 3600) AS n_over_hour, count(*) FILTER (delay > 86400) AS n_over_day,
    max(delay) AS max_delay_seconds
FROM (SELECT *, epoch(received_at - datetime_to_utc) AS delay FROM measurements) WHERE delay IS NOT NULL GROUP BY ALL"""


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of up to three hours in each sensor's series by linear interpolation.

    Models need a continuous series. ``filled`` marks the interpolated rows; longer gaps are left unfilled.
    """
    return quality.fill_short_gaps(load(spark, data_dir, "hourly"))


FILL_SHORT_GAPS_SQL = f"""
WITH steps AS (
    SELECT {sql.KEY_COLUMNS}, value, lead(value) OVER w AS next_value,
        epoch(lead(datetime_from_utc) OVER w - datetime_from_utc) / 3600 AS hours_on
    FROM {sql.READINGS} WINDOW w AS (PARTITION BY sensor_id ORDER BY datetime_from_utc)
)
SELECT {sql.KEY_COLUMNS}, value, false AS filled FROM steps
UNION ALL
SELECT sensor_id, datetime_from_utc + to_hours(k), value + (next_value - value) * k / hours_on, true
FROM steps JOIN range(1, 4) t (k) ON k < hours_on WHERE hours_on IN (2, 3, 4)"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive hours in which a sensor reports the same value.

    Real concentrations always fluctuate, so a flatline indicates a stuck instrument.
    """
    return quality.detect_flatlines(load(spark, data_dir, "hourly"))


STUCK_SENSOR_RUNS_SQL = f"""
WITH marked AS (
    SELECT *, (lag(value) OVER w = value AND lag(datetime_from_utc) OVER w = datetime_from_utc - INTERVAL 1 HOUR)
        IS NOT TRUE AS opens
    FROM {sql.READINGS} WINDOW w AS (PARTITION BY sensor_id ORDER BY datetime_from_utc)
)
SELECT sensor_id, min(datetime_from_utc) AS first_utc, max(datetime_from_utc) AS last_utc, count(*) AS n_hours, value
FROM (SELECT *, sum(opens::int) OVER (PARTITION BY sensor_id ORDER BY datetime_from_utc) AS run FROM marked)
GROUP BY sensor_id, run, value HAVING count(*) >= 6"""


def spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are outliers relative to their sensor's monthly median.

    Scores are scaled by the median absolute deviation (MAD), which the spikes themselves do not inflate.
    """
    return quality.detect_spikes(load(spark, data_dir, "hourly"))


SPIKE_OUTLIERS_SQL = f"""
WITH dated AS (SELECT {sql.KEY_COLUMNS}, value, date_trunc('month', datetime_from_utc) AS month_start FROM {sql.READINGS}),
centred AS (
    SELECT * FROM dated JOIN (
        SELECT sensor_id, month_start, median(value) AS month_median FROM dated GROUP BY ALL HAVING count(*) >= 24
    ) USING (sensor_id, month_start)
)
SELECT {sql.KEY_COLUMNS}, value, month_median, month_mad, abs(value - month_median) / month_mad AS score
FROM centred JOIN (
    SELECT sensor_id, month_start, median(abs(value - month_median)) AS month_mad FROM centred GROUP BY ALL
) USING (sensor_id, month_start)
WHERE month_mad > 0 AND round(score, 6) > 10"""
