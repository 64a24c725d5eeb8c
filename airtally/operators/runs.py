"""Queries over the append-only job ledger.

Jobs that start in the same second share an id, so a run is keyed by ``job_id``, ``job_name`` and ``start_time``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.numbers import total
from airtally.functions.times import (
    SECONDS_PER_DAY,
    add_seconds,
    seconds_between,
    utc_month_start,
)
from airtally.operators.ranking import exact_median, top
from airtally.operators.series import with_max_previous_end
from airtally.schemas import FAILED, LEDGER_COLUMNS, RUN_KEY, RUNNING, SUCCESS
from airtally.scratch import checkpoint


def get_current_run_state(ledger: DataFrame) -> DataFrame:
    """Return the current state of each run, with its number of ledger entries.

    A terminal status takes precedence over ``RUNNING``, then the latest ``end_time`` is preferred. The other
    columns break any remaining ties, so the result does not depend on row order.
    """
    non_key_cols = [name for name in LEDGER_COLUMNS if name not in RUN_KEY]
    precedence = [
        F.col("status") == RUNNING,
        F.col("end_time").isNull(),
        -F.unix_micros("end_time"),
    ]
    for name in non_key_cols:
        precedence += [F.col(name).isNull(), F.col(name)]
    return (
        ledger.groupBy(*RUN_KEY)
        .agg(
            F.min(F.struct(*precedence)).alias("current"),
            F.count("*").alias("n_entries"),
        )
        .select(*RUN_KEY, *(f"current.{name}" for name in non_key_cols), "n_entries")
    )


def get_recent_runs(ledger: DataFrame, n: int = 10) -> DataFrame:
    """Return the current state of the ``n`` most recently started runs, aggregating only their ledger entries."""
    recent_run_keys = top(
        ledger.select(*RUN_KEY).distinct(),
        [F.desc("start_time"), "job_id", "job_name"],
        n,
    )
    run_states = get_current_run_state(
        ledger.join(F.broadcast(recent_run_keys), list(RUN_KEY), "left_semi")
    )
    return (
        run_states.join(F.broadcast(recent_run_keys), list(RUN_KEY))
        .select("position", *LEDGER_COLUMNS)
        .orderBy("position")
    )


def compute_run_stats(ledger: DataFrame) -> DataFrame:
    """Compute run counts by status, rows inserted and median duration for each job and UTC month."""
    keys = ["job_name", "month_start"]
    duration_seconds = seconds_between("start_time", "end_time")
    runs = checkpoint(
        get_current_run_state(ledger).select(
            "job_name",
            utc_month_start("start_time").alias("month_start"),
            F.when(duration_seconds >= 0, duration_seconds).alias("seconds"),
            "start_time",
            "status",
            "rows_inserted",
        )
    )
    outcomes = runs.groupBy(*keys).agg(
        F.count("*").alias("n_runs"),
        *(
            F.count_if(F.col("status") == status).alias(f"n_{status.lower()}")
            for status in (SUCCESS, FAILED, RUNNING)
        ),
        total(F.when(F.col("status") == SUCCESS, F.col("rows_inserted"))).alias(
            "rows_inserted"
        ),
    )
    medians = exact_median(
        runs.select(*keys, "seconds", "start_time"), keys, "seconds", "median_seconds"
    )
    return outcomes.join(medians, keys, "left")


def find_unloaded_ranges(ledger: DataFrame) -> DataFrame:
    """Return the gaps between the source time ranges loaded by each job's successful runs."""
    loaded_ranges = ledger.filter(F.col("status") == SUCCESS).select(
        "job_name",
        F.col("source_start_time").alias("start"),
        F.col("source_end_time").alias("end"),
    )
    intervals = (
        loaded_ranges.filter("start < end")
        .groupBy("job_name", "start")
        .agg(F.max("end").alias("end"))
    )
    intervals_after_gap = with_max_previous_end(intervals, ["job_name"]).filter(
        "reach < start"
    )
    return intervals_after_gap.select(
        "job_name", F.col("reach").alias("gap_start"), F.col("start").alias("gap_end")
    )


def find_overlapping_runs(
    ledger: DataFrame, run_timeout_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return the runs that started before an earlier run of the same job had ended.

    Tables assume a single writer, so these runs may have inserted duplicates. ``busy_until`` is the latest end time
    of the earlier finished runs. ``earlier_unclosed`` flags an overlap with a run still marked ``RUNNING``. Such a run
    counts as active for ``run_timeout_seconds`` after its start; otherwise a crashed run would overlap every later run.
    """
    start = F.col("start")
    is_running = F.col("status") == RUNNING
    runs = get_current_run_state(ledger).select(
        "job_id", "job_name", F.col("start_time").alias("start"), "status", "end_time"
    )

    def with_overlap_end(df: DataFrame, end: Column, output_col: str) -> DataFrame:
        intervals = with_max_previous_end(df.withColumn("end", end), ["job_name"])
        return intervals.withColumn(
            output_col, F.when(start < F.col("reach"), F.col("reach"))
        ).drop("reach")

    runs = with_overlap_end(
        checkpoint(runs), F.when(~is_running, F.col("end_time")), "busy_until"
    )
    runs = with_overlap_end(
        runs, F.when(is_running, add_seconds(start, run_timeout_seconds)), "open_until"
    )
    overlaps_unfinished_run = F.col("open_until").isNotNull()
    return runs.filter(
        F.col("busy_until").isNotNull() | overlaps_unfinished_run
    ).select(
        "job_id",
        "job_name",
        start.alias("start_time"),
        "busy_until",
        overlaps_unfinished_run.alias("earlier_unclosed"),
    )
