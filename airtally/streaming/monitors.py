"""Streaming jobs that incrementally maintain report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtally import schemas
from airtally.balance import broadcast_if_small, semi_join
from airtally.config import BACKFILL_RANGE, PM25, PM25_LIMIT, TimeRange
from airtally.functions.numbers import is_valid_concentration, is_finite, total
from airtally.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    add_seconds,
    time_bucket_index,
    time_bucket_start,
)
from airtally.operators.arrivals import has_sensor_hour_key, union_by_name
from airtally.operators.coverage import presence_pct
from airtally.operators.series import merge_intervals
from airtally.operators.sites import map_regions_to_sensors
from airtally.schemas import READING_KEY, RUN_KEY, RUNNING
from airtally.scratch import Scratch
from airtally.sources.partitions import Period
from airtally.sources.tables import Layout, Table
from airtally.streaming.feed import FileStreamSource

# Report tables.

HOURLY_MEANS = Layout(
    "sensor_id bigint, hour_start timestamp, n_measurements bigint, mean_value double, max_value double",
    ("sensor_id", "hour_start"),
    (Period("date", "hour_start"),),
    "sensor_id",
)
LATEST_READINGS = Layout(
    "sensor_id bigint, datetime_from_utc timestamp, value double, units string, pollutant string, ingest_seq bigint",
    ("sensor_id",),
    bucketed_by="sensor_id",
)
COVERAGE = Layout(
    "sensor_id bigint, observations bigint, presence_pct double, distinct_hours bigint",
    ("sensor_id",),
    bucketed_by="sensor_id",
)
SESSIONS = Layout(
    "sensor_id bigint, first_utc timestamp, last_utc timestamp, n_times bigint",
    ("sensor_id", "first_utc"),
    (Period("date", "last_utc"),),
    "sensor_id",
)
ALERTS = Layout(
    "region_code string, hour_start timestamp, n_sensors bigint, max_value double",
    ("region_code", "hour_start"),
    (Period("month", "hour_start"),),
)
OPEN_RUNS = Layout(
    "job_id string, job_name string, start_time timestamp, superseded boolean", RUN_KEY
)

# State tables, stored as ``<table>_seen``.

_DATE_PARTITIONING = (Period("date", "datetime_from_utc"),)
SEEN_MEASUREMENTS = Layout(
    "sensor_id bigint, datetime_from_utc timestamp, value double",
    (*READING_KEY, "value"),
    _DATE_PARTITIONING,
    "sensor_id",
)
SEEN_TIMES = Layout(
    "sensor_id bigint, datetime_from_utc timestamp, loaded_by string",
    READING_KEY,
    _DATE_PARTITIONING,
    "sensor_id",
)
SEEN_HOURS = Layout(
    "sensor_id bigint, block_start timestamp, hours bigint",
    ("sensor_id", "block_start"),
    (Period("month", "block_start"),),
    "sensor_id",
)
SEEN_HIGH_HOURS = Layout(
    "sensor_id bigint, hour_start timestamp",
    ("sensor_id", "hour_start"),
    (Period("month", "hour_start"),),
    "sensor_id",
)
SEEN_CLOSED_RUNS = Layout(
    "job_id string, job_name string, start_time timestamp",
    RUN_KEY,
    (Period("month", "start_time"),),
)
LATEST_STARTS = Layout(
    "job_name string, latest_start timestamp", ("job_name",), bucketed_by="job_name"
)

_HOURS_PER_BLOCK = 64


def hourly_means(
    spark: SparkSession, feed: FileStreamSource, table: str
) -> StreamingQuery:
    """Maintain the hourly count, mean and maximum of each sensor's raw measurements. Exact duplicates count once.

    Each batch appends its new measurements to the state table and recomputes the affected sensor-hours.
    """
    means_table = Table(spark, table, HOURLY_MEANS).ensure()
    state_table = _ensure_state_table(spark, table, SEEN_MEASUREMENTS)
    hour_start = time_bucket_start("datetime_from_utc", SECONDS_PER_HOUR).alias(
        "hour_start"
    )

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return df.groupBy("sensor_id", "hour_start").agg(
            F.count("*").alias("n_measurements"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )

    def process_batch(batch_df: DataFrame, batch_label: str, scratch: Scratch) -> None:
        incoming_df = scratch.snapshot(batch_df.distinct())
        write_scope = state_table.footprint(incoming_df)
        state_table.append_new(incoming_df, write_scope.near)
        state_df = state_table.read(write_scope.partitions).select("*", hour_start)
        means_table.upsert(
            scratch.snapshot(
                semi_join(
                    state_df,
                    incoming_df.select("sensor_id", hour_start),
                    aggregate_hourly,
                )
            ),
            batch_label,
        )

    valid_df = feed.read(spark, schemas.MEASUREMENTS).filter(
        has_sensor_hour_key() & is_valid_concentration(F.col("value"))
    )
    return feed.start(valid_df.select(*READING_KEY, "value"), process_batch)


def latest_readings(
    spark: SparkSession, feed: FileStreamSource, table: str
) -> StreamingQuery:
    """Maintain each sensor's latest valid staged reading, breaking ties by the lowest ``ingest_seq``.

    This is the only stream that uses Spark's state store, with one row per sensor.
    """
    latest_table = Table(spark, table, LATEST_READINGS).ensure()
    reading = F.struct("datetime_from_utc", "value", "units", "pollutant", "ingest_seq")
    latest_df = (
        feed.read(spark, schemas.STAGED_HOURLY)
        .filter(has_sensor_hour_key() & is_valid_concentration(F.col("value")))
        .groupBy("sensor_id")
        .agg(
            F.max_by(
                reading, F.struct("datetime_from_utc", F.bitwise_not("ingest_seq"))
            ).alias("reading")
        )
        .select("sensor_id", "reading.*")
    )
    return feed.start(
        latest_df,
        lambda batch_df, batch_label, scratch: latest_table.upsert(
            scratch.snapshot(batch_df), batch_label
        ),
        "update",
    )


def sensor_coverage(
    spark: SparkSession,
    feed: FileStreamSource,
    table: str,
    time_range: TimeRange = BACKFILL_RANGE,
) -> StreamingQuery:
    """Maintain each sensor's observation count and exact distinct hour count, which together reveal duplicates.

    Seen hours are stored as bitmaps of 64 hours per row. Each block holds timestamps with the same offset within
    the hour, so starts at half past or at odd seconds stay distinct. Each batch increments its sensors' counts.
    """
    coverage_table = Table(spark, table, COVERAGE).ensure()
    state_table = _ensure_state_table(spark, table, SEEN_HOURS)
    block_key_cols = list(SEEN_HOURS.key)
    count_cols = ("observations", "distinct_hours")
    bit_index = F.pmod(
        time_bucket_index("datetime_from_utc", SECONDS_PER_HOUR), _HOURS_PER_BLOCK
    ).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

    def process_batch(batch_df: DataFrame, batch_label: str, scratch: Scratch) -> None:
        by_block = batch_df.groupBy(
            "sensor_id",
            add_seconds("datetime_from_utc", -bit_index * SECONDS_PER_HOUR).alias(
                "block_start"
            ),
        )
        incoming_df = by_block.agg(
            F.count("datetime_from_local").alias("observations"),
            F.bit_or(bit_mask).alias("hours"),
        )
        incoming_df = scratch.snapshot(incoming_df)
        state_df = (
            state_table.footprint(incoming_df)
            .near.groupBy(*block_key_cols)
            .agg(F.bit_or("hours").alias("known"))
        )
        new_hours_mask = F.col("hours").bitwiseAND(
            F.bitwise_not(F.coalesce("known", F.lit(0)))
        )
        delta_df = scratch.snapshot(
            incoming_df.join(state_df, block_key_cols, "left").withColumn(
                "hours", new_hours_mask
            )
        )

        if coverage_table.last_rewrite() != batch_label:
            combined_df = union_by_name(
                delta_df.withColumn("distinct_hours", F.bit_count("hours")),
                _get_matching_rows(coverage_table, delta_df),
            )
            totals_df = combined_df.groupBy("sensor_id").agg(
                *(total(col).alias(col) for col in count_cols)
            )
            report_df = totals_df.withColumn(
                "presence_pct", presence_pct(F.col("observations"), time_range)
            )
            coverage_table.upsert(scratch.snapshot(report_df), batch_label)
        state_table.append(delta_df.filter("hours != 0"))

    return feed.start(
        feed.read(spark, schemas.HOURLY).filter(F.col("sensor_id").isNotNull()),
        process_batch,
    )


def reporting_sessions(
    spark: SparkSession,
    feed: FileStreamSource,
    table: str,
    max_silence_seconds: int = 30 * SECONDS_PER_MINUTE,
) -> StreamingQuery:
    """Sessionize each sensor's measurements. A late measurement can merge two sessions.

    Spark's session windows would hold all of a sensor's sessions in one task and, without a watermark, emit
    them all in every batch. Instead, new timestamps are merged into nearby existing sessions, and only
    partitions with a changed session are rewritten.
    """
    sessions_table = Table(spark, table, SESSIONS).ensure()
    state_table = _ensure_state_table(spark, table, SEEN_TIMES)
    session_cols = ("sensor_id", "first_utc", "last_utc", "n_times")

    def process_batch(batch_df: DataFrame, batch_label: str, scratch: Scratch) -> None:
        if sessions_table.last_rewrite() == batch_label:
            return
        incoming_df = scratch.snapshot(batch_df.distinct())
        write_scope = state_table.footprint(incoming_df)
        state_table.append_new(
            incoming_df.withColumn("loaded_by", F.lit(batch_label)), write_scope.near
        )

        # Timestamps in one gap-sized bucket share a session, so pre-aggregate to keep busy sensors to few intervals.
        new_times_df = state_table.read(write_scope.partitions).filter(
            F.col("loaded_by") == batch_label
        )
        by_bucket = new_times_df.groupBy(
            "sensor_id",
            time_bucket_index("datetime_from_utc", max_silence_seconds).alias("slot"),
        )
        intervals_df = by_bucket.agg(
            F.min("datetime_from_utc"), F.max("datetime_from_utc"), F.count("*")
        ).drop("slot")
        intervals_df = scratch.snapshot(intervals_df.toDF(*session_cols))

        existing_df = scratch.snapshot(
            _get_nearby_sessions(
                sessions_table, intervals_df, max_silence_seconds
            ).select(*session_cols)
        )
        combined_df = existing_df.union(intervals_df).toDF(
            "sensor_id", "start", "end", "weight"
        )
        merged_df = scratch.snapshot(
            merge_intervals(combined_df, ["sensor_id"], max_silence_seconds).toDF(
                *session_cols
            )
        )
        sessions_table.upsert(
            merged_df.subtract(existing_df),
            batch_label,
            removed=existing_df.subtract(merged_df),
        )

    return feed.start(
        feed.read(spark, schemas.MEASUREMENTS)
        .filter(has_sensor_hour_key())
        .select(*READING_KEY),
        process_batch,
    )


def region_alerts(
    spark: SparkSession,
    feed: FileStreamSource,
    table: str,
    sites: DataFrame,
    boxes: DataFrame,
    pollutant: str = PM25,
    limit: float = PM25_LIMIT,
) -> StreamingQuery:
    """Maintain an alert for each region and hour with a staged value above ``limit``. Revisions never retract one.

    Any exceedance can raise ``max_value``, but each sensor counts once per hour toward ``n_sensors``. The
    region-to-sensor mapping is fixed when the stream starts.
    """
    alerts_table = Table(spark, table, ALERTS).ensure()
    state_table = _ensure_state_table(spark, table, SEEN_HIGH_HOURS)
    region_sensors_df = broadcast_if_small(map_regions_to_sensors(sites, boxes))
    value = F.col("value")

    def process_batch(batch_df: DataFrame, batch_label: str, scratch: Scratch) -> None:
        by_hour = batch_df.groupBy(
            "sensor_id",
            time_bucket_start("datetime_from_utc", SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
        )
        peaks_df = scratch.snapshot(by_hour.agg(F.max(value).alias("max_value")))
        new_hours_df = scratch.snapshot(
            peaks_df.join(
                state_table.footprint(peaks_df).near,
                list(SEEN_HIGH_HOURS.key),
                "left_anti",
            )
        )

        if alerts_table.last_rewrite() != batch_label:
            delta_df = union_by_name(
                peaks_df, new_hours_df.withColumn("n_sensors", F.lit(1))
            ).join(region_sensors_df, "sensor_id")
            by_region_hour = union_by_name(
                delta_df, _get_matching_rows(alerts_table, delta_df)
            ).groupBy(*ALERTS.key)
            alerts_df = by_region_hour.agg(
                total("n_sensors").alias("n_sensors"),
                F.max("max_value").alias("max_value"),
            )
            alerts_table.upsert(scratch.snapshot(alerts_df), batch_label)
        state_table.append(new_hours_df)

    exceeds_limit = (
        has_sensor_hour_key()
        & (F.col("pollutant") == pollutant)
        & is_finite(value)
        & (value > limit)
    )
    return feed.start(
        feed.read(spark, schemas.STAGED_HOURLY).filter(exceeds_limit), process_batch
    )


def open_runs(
    spark: SparkSession, feed: FileStreamSource, table: str
) -> StreamingQuery:
    """Maintain the runs that started but never finished, flagging those superseded by a later run of the same job.

    A terminal status closes a run permanently, even if it arrives before the start record. Each job's latest
    start time is stored in ``<table>_jobs``.
    """
    open_table = Table(spark, table, OPEN_RUNS).ensure()
    closed_table = _ensure_state_table(spark, table, SEEN_CLOSED_RUNS)
    jobs_table = Table(spark, f"{table}_jobs", LATEST_STARTS).ensure()
    key_cols = list(RUN_KEY)

    def process_batch(batch_df: DataFrame, batch_label: str, scratch: Scratch) -> None:
        runs_df = scratch.snapshot(
            batch_df.groupBy(*key_cols).agg(
                F.bool_or(F.col("status") != RUNNING).alias("closed")
            )
        )
        partitions = closed_table.partitions_of(runs_df)
        closed_table.append_new(runs_df.filter("closed"), closed_table.read(partitions))
        starts_df = union_by_name(
            runs_df.withColumnRenamed("start_time", "latest_start"),
            _get_matching_rows(jobs_table, runs_df),
        )
        jobs_table.upsert(
            scratch.snapshot(
                starts_df.groupBy("job_name").agg(
                    F.max("latest_start").alias("latest_start")
                )
            )
        )

        open_df = (
            union_by_name(open_table.read(), runs_df)
            .select(*key_cols)
            .subtract(closed_table.read(partitions).select(*key_cols))
        )
        is_superseded = F.col("start_time") < F.col("latest_start")
        open_table.rewrite(
            open_df.join(jobs_table.read(), "job_name").withColumn(
                "superseded", is_superseded
            ),
            label=batch_label,
        )

    return feed.start(feed.read(spark, schemas.JOB_LEDGER), process_batch)


def _ensure_state_table(spark: SparkSession, table: str, spec: Layout) -> Table:
    return Table(spark, f"{table}_seen", spec).ensure()


def _get_matching_rows(table: Table, df: DataFrame) -> DataFrame:
    """Return the rows of ``table`` whose key appears in ``df``."""
    return table.read(table.partitions_of(df)).join(
        df, list(table.layout.key), "left_semi"
    )


def _get_nearby_sessions(
    sessions_table: Table, intervals_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the existing sessions that overlap each sensor's overall interval range, padded by ``gap_seconds``.

    Sessions are partitioned by end date, so only the sensors' buckets from the range's start date onward are read.
    """
    since = add_seconds(F.min("first_utc"), -gap_seconds)
    until = add_seconds(F.max("last_utc"), gap_seconds)
    ranges_df = intervals_df.groupBy("sensor_id").agg(
        since.alias("since"), until.alias("until")
    )
    min_date_by_bucket: dict[str, str] = {}
    for partition in sessions_table.partitions_of(
        ranges_df.withColumn("last_utc", F.col("since"))
    ):
        date, _, bucket = partition.partition("/")
        min_date_by_bucket.setdefault(bucket, date)

    def is_candidate_partition(partition: str) -> bool:
        date, _, bucket = partition.partition("/")
        return bucket in min_date_by_bucket and date >= min_date_by_bucket[bucket]

    candidates_df = sessions_table.read(
        list(filter(is_candidate_partition, sessions_table.partitions()))
    )
    return candidates_df.join(ranges_df, "sensor_id").filter(
        "last_utc >= since AND first_utc <= until"
    )
