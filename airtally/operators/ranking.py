"""Row numbering, top-N and exact medians that avoid moving all input to a single partition."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.numbers import array_literal
from airtally.scratch import checkpoint, new_scratch_path


def top(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading ``position`` column. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the limit within each task before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort all rows by ``order_by`` and add a 1-based row number as ``position``.

    An unpartitioned window would run in a single task. Instead, each task numbers its own range
    partition of the sorted rows, and only one offset per partition is exchanged.
    """
    numbered = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        numbered.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )

    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    next_position = 1
    for partition_id, first_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = next_position - first_id
        next_position += n_rows
    offset = F.get(array_literal(offsets, "bigint"), "_range")
    return numbered.select(*df.columns, (F.col("_id") + offset).alias("position"))


def iter_batches(
    df: DataFrame, order_by: Sequence[Column | str], batch_size: int | None
) -> Iterator[DataFrame]:
    """Snapshot ``df`` and yield batches of ``batch_size`` rows in ``order_by`` order; ``None`` means a single batch.

    Each batch is written to its own partition directory, so the cost of reading one is independent of the input size.
    """
    df = checkpoint(df)
    n_rows = df.count()
    if not batch_size or n_rows <= batch_size:
        yield from [df] if n_rows else []
        return
    scratch_path = new_scratch_path(df.sparkSession)
    batched = with_global_row_number(df, order_by).withColumn(
        "position", F.floor((F.col("position") - 1) / batch_size)
    )
    batched.write.partitionBy("position").parquet(scratch_path)
    for batch_index in range(math.ceil(n_rows / batch_size)):
        yield df.sparkSession.read.schema(df.schema).parquet(
            f"{scratch_path}/position={batch_index}"
        )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return ``keys`` and the exact median of each group's non-null values as ``output_col``. Keys must not be null.

    Spark's built-in ``median`` holds all of a group's values in one task. This uses a distributed sort and looks up
    the middle rows. Other columns of ``df`` act as tiebreakers, so many equal values can be split across partitions.
    """
    keys = list(keys)
    tiebreaker_cols = [
        column for column in df.columns if column not in (*keys, value_col)
    ]
    ranked = with_global_row_number(
        df.filter(F.col(value_col).isNotNull()), [*keys, value_col, *tiebreaker_cols]
    )
    midpoint = (F.min("position") + F.max("position")) / 2
    group_midpoints = ranked.groupBy(*keys).agg(
        F.array(F.floor(midpoint), F.ceil(midpoint)).alias("middles")
    )
    median_positions = group_midpoints.select(F.explode("middles").alias("position"))
    return (
        ranked.join(median_positions, "position", "left_semi")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )
