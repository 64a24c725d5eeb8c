"""Time series window operators that distribute a long series across tasks.

A window partitioned only by sensor sorts that sensor's entire history in one task. These operators
also partition by time block, then correct the results at block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtally.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    add_seconds,
    time_bucket_index,
)

BLOCK_SECONDS = 32 * SECONDS_PER_DAY

# Block length as a multiple of the window lookback, large enough that few rows are replicated to a second block.
_LOOKBACKS_PER_BLOCK = 32

# Takes a time-ordered window spec and returns the columns to add, keyed by name.
WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def with_range_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback_seconds: int,
    build_columns: WindowColumns,
) -> DataFrame:
    """Add window columns that look back at most ``lookback_seconds`` within each key.

    The last rows of each block are replicated into the next block, so a single window is enough. The
    window is ordered by epoch microseconds, so range frame bounds must be in microseconds.
    """
    block_seconds = lookback_seconds * _LOOKBACKS_PER_BLOCK
    source_block = time_bucket_index(time_col, block_seconds)
    target_blocks = F.sequence(
        source_block,
        time_bucket_index(add_seconds(time_col, lookback_seconds), block_seconds),
    )
    return (
        df.select(
            "*",
            F.unix_micros(time_col).alias("_micros"),
            F.explode(target_blocks).alias("_block"),
        )
        .withColumns(
            build_columns(Window.partitionBy(*keys, "_block").orderBy("_micros"))
        )
        .filter(F.col("_block") == source_block)
        .drop("_micros", "_block")
    )


def with_row_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback_rows: int,
    build_columns: WindowColumns,
) -> DataFrame:
    """Add window columns that look back at most ``lookback_rows`` rows within each key, regardless of their age.

    Most rows are computed within their own block. The first ``lookback_rows`` rows of each block use a second
    window containing only the head and tail rows of each block. Timestamps must be unique per key.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    cross_block_window = Window.partitionBy(*keys).orderBy(time_col)
    flagged = df.withColumn(
        "_block", time_bucket_index(time_col, BLOCK_SECONDS)
    ).withColumns(
        {
            "_head": F.row_number().over(block_window) <= lookback_rows,
            "_tail": F.lead(time_col, lookback_rows).over(block_window).isNull(),
        }
    )
    interior_rows = flagged.withColumns(build_columns(block_window)).filter("not _head")
    head_rows = (
        flagged.filter("_head or _tail")
        .withColumns(build_columns(cross_block_window))
        .filter("_head")
    )
    return interior_rows.unionByName(head_rows).drop("_block", "_head", "_tail")


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_seconds: int,
    **value_cols: Column,
) -> DataFrame:
    """Add a rolling sum per key of each of ``value_cols`` over the interval ``(t - window_seconds, t]``.

    Time is split into buckets of ``window_seconds``, so each window covers a suffix of one bucket and a prefix of the
    next. These are computed as backward and forward running sums, which takes linear time regardless of row density.
    Nothing is subtracted, so values outside a window cannot corrupt its sum.
    """
    bucket_micros = window_seconds * MICROS_PER_SECOND
    is_original = F.col("_lent") == 0
    bucket_window = Window.partitionBy(*keys, "_slot")
    forward_window = bucket_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    backward_window = bucket_window.orderBy(F.desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    sums = {
        name: F.sum(F.when(is_original, value)).over(forward_window)
        + F.coalesce(F.sum(F.when(~is_original, value)).over(backward_window), F.lit(0))
        for name, value in value_cols.items()
    }
    bucket_cols = {
        "_slot": time_bucket_index(time_col, window_seconds) + F.col("_lent"),
        "_offset": F.pmod(F.unix_micros(time_col), bucket_micros),
    }
    replicated = df.withColumn("_lent", F.explode(F.lit([0, 1]))).withColumns(
        bucket_cols
    )
    return replicated.withColumns(sums).filter(is_original).drop("_lent", *bucket_cols)


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], tolerance_seconds: int = 0
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``tolerance_seconds`` apart.

    The input and output have ``keys``, ``start`` and ``end`` timestamps, and a ``weight`` that is summed.
    Each interval is replicated to every block it overlaps. Merged intervals contained in one block are final;
    at most two per block cross a boundary, and only those are merged in a second pass.
    """
    first_block = time_bucket_index("start", BLOCK_SECONDS)
    last_block = time_bucket_index(add_seconds("end", tolerance_seconds), BLOCK_SECONDS)
    replicated = intervals.withColumn(
        "_block", F.explode(F.sequence(first_block, last_block))
    ).withColumn(
        "weight", F.when(F.col("_block") == first_block, F.col("weight")).otherwise(0)
    )
    merged = _merge_intervals_by_key(
        replicated, [*keys, "_block"], tolerance_seconds
    ).drop("_block")
    cross_block_intervals = merged.filter(first_block != last_block)
    return merged.filter(first_block == last_block).unionByName(
        _merge_intervals_by_key(cross_block_intervals, keys, tolerance_seconds)
    )


def with_max_previous_end(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``reach``: the maximum ``end`` among intervals with the same key and an earlier ``start``.

    Intervals are partitioned into blocks by ``start``. A seed row in each block carries the maximum of earlier blocks.
    """
    bucketed = intervals.withColumn("_block", time_bucket_index("start", BLOCK_SECONDS))
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        bucketed.groupBy(*keys, "_block")
        .agg(F.max("end").alias("end"))
        .withColumn("end", F.max("end").over(preceding_blocks_window))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        F.unix_micros("start").asc_nulls_first()
    )
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            "reach",
            F.max("end").over(block_window.rangeBetween(Window.unboundedPreceding, -1)),
        )
        .filter(F.col("start").isNotNull())
        .drop("_block")
    )


def _merge_intervals_by_key(
    intervals: DataFrame, keys: Sequence[str], tolerance_seconds: int
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_opens", F.col("start") > add_seconds(max_previous_end, tolerance_seconds)
        )
        .withColumn("_span", F.count_if("_opens").over(window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("weight").alias("weight"),
        )
        .drop("_span")
    )
