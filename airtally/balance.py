"""Join and partitioning helpers for large tables and skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.scratch import checkpoint

# Roughly 100 MB as a hash table, assuming a few numeric columns per row.
BROADCAST_ROWS = 2_000_000

# A single task can sort this many readings in seconds.
ROWS_PER_TASK = 4_000_000

# Salt buckets are hash-partitioned, so each task needs several small buckets for the load to balance.
_SHARES_PER_TASK = 4

Operator = Callable[[DataFrame], DataFrame]


def broadcast_if_small(rows: DataFrame, row_weight: int = 1) -> DataFrame:
    """Count a DataFrame and add a broadcast hint if it is small. ``row_weight`` scales the count for wide rows.

    Spark cannot estimate the size of an aggregate up front and would start shuffling the readings before
    the size is known. Larger DataFrames use a sort-merge join, where adaptive query execution (AQE) handles skew.
    """
    rows = checkpoint(rows)
    return (
        F.broadcast(rows)
        if rows.count() * row_weight <= BROADCAST_ROWS
        else rows.hint("merge")
    )


def semi_join(
    rows: DataFrame, keys_df: DataFrame, aggregate: Operator = lambda rows: rows
) -> DataFrame:
    """Left semi join ``rows`` to ``keys_df``, with an optional aggregation that must preserve the join keys.

    A small key set is broadcast and applied first, so unmatched rows are never aggregated. A large key set
    is joined after the aggregation, so the aggregated result is shuffled instead of the input rows.
    """
    keys_df = checkpoint(keys_df.distinct())
    if keys_df.count() <= BROADCAST_ROWS:
        return aggregate(rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi"))
    return aggregate(rows).join(keys_df.hint("merge"), keys_df.columns, "left_semi")


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``rows`` with a broadcast semi join, or return them unchanged if ``keys_df`` is too large to broadcast."""
    keys_df = checkpoint(keys_df)
    return (
        rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
        if keys_df.count() <= BROADCAST_ROWS
        else rows
    )


def salted_join(
    probe_df: DataFrame,
    skewed_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    share: int = 256,
    how: str = "inner",
) -> DataFrame:
    """Run an ``inner`` or ``right`` join, salting the hot keys of ``skewed_df`` into buckets of about ``share`` rows.

    Intended for joins whose output is much larger than their input. AQE only considers input size,
    so it would neither split these keys nor keep the join parallel across the cluster.
    """
    keys = list(keys)
    hot_keys = (
        skewed_df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / share).alias("_shares"))
        .filter("_shares > 1")
    )
    hot_keys = broadcast_if_small(hot_keys)
    probe_df, skewed_df = (
        df.join(hot_keys, keys, "left") for df in (probe_df, skewed_df)
    )
    return _join_with_salt(probe_df, skewed_df, keys, [id_col], how)


def join_totals_salted(
    rows: DataFrame, totals: DataFrame, key: str, count_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Join ``rows`` to materialised ``totals``, with one row per ``key`` and its row count's upper bound in ``count_col``.

    Hot keys are salted by ``id_cols`` regardless of the session configuration, and ``rows`` is scanned only once.
    Only the hashes of the hot keys are broadcast, and there are fewer than four per task.
    """
    n_rows = totals.agg(F.sum(count_col)).first()[0] or 0
    bucket_size = (
        n_rows // (_SHARES_PER_TASK * get_cluster_parallelism(rows.sparkSession)) + 1
    )
    hot_keys = totals.filter(F.col(count_col) > bucket_size).groupBy(
        F.xxhash64(key).alias("_hash")
    )
    hot_keys = F.broadcast(
        hot_keys.agg(F.ceil(F.max(count_col) / bucket_size).alias("_shares"))
    )
    totals, rows = (
        df.join(hot_keys, F.xxhash64(key) == F.col("_hash"), "left").drop("_hash")
        for df in (totals, rows)
    )
    return _join_with_salt(totals, rows, [key], id_cols, "inner")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    id_col: str,
    outer: bool = False,
    row_weight: int = 1,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key. Set ``outer`` to keep unmatched rows.

    Avoids skew regardless of the session configuration: a small lookup table is broadcast, and
    otherwise hot keys are salted by ``id_col``.
    """
    table = checkpoint(table)
    if table.count() * row_weight <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table), list(keys), "left" if outer else "inner")
    joined = salted_join(
        table, rows, keys, id_col, ROWS_PER_TASK, "right" if outer else "inner"
    )
    return joined.select(*dict.fromkeys([*keys, *rows.columns, *table.columns]))


def apply_by_group_size(
    rows: DataFrame, keys: Sequence[str], default_op: Operator, skew_op: Operator
) -> DataFrame:
    """Apply ``default_op`` to groups that fit in one task, and the more expensive ``skew_op`` to the rest.

    Both operators must produce the same result for any given group.
    """
    keys = list(keys)
    hot_keys = checkpoint(
        rows.groupBy(*keys).count().filter(F.col("count") > ROWS_PER_TASK).select(*keys)
    )
    if hot_keys.isEmpty():
        return default_op(rows)
    hot_keys = broadcast_if_small(hot_keys)
    return default_op(rows.join(hot_keys, keys, "left_anti")).unionByName(
        skew_op(rows.join(hot_keys, keys, "left_semi"))
    )


def spread(df: DataFrame, *id_cols: str) -> DataFrame:
    """Repartition a scan across all cores by ``id_cols`` if it has few partitions; otherwise return it unchanged.

    JSON and CSV text compresses so well that a single input split can take a minute to parse.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *id_cols)
        if 3 * df.rdd.getNumPartitions() <= cores
        else df
    )


def get_cluster_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to use the whole cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _join_with_salt(
    probe_df: DataFrame,
    skewed_df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    how: str,
) -> DataFrame:
    """Hash each skewed row into one of its key's ``_shares`` buckets (null means 1) and replicate probe rows to all."""
    num_buckets = F.coalesce("_shares", F.lit(1))
    num_partitions = get_cluster_parallelism(skewed_df.sparkSession)

    def salt_and_repartition(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.withColumn("_salt", salt)
            .drop("_shares")
            .repartition(num_partitions, *keys, "_salt")
        )

    left = salt_and_repartition(
        probe_df, F.explode(F.sequence(F.lit(0).cast("bigint"), num_buckets - 1))
    )
    right = salt_and_repartition(skewed_df, F.pmod(F.xxhash64(*id_cols), num_buckets))
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")
