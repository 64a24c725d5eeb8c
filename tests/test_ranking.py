"""Tests for global row numbers, batching and exact medians across partitions."""

from __future__ import annotations

from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from airtally.operators.ranking import (
    exact_median,
    iter_batches,
    top,
    with_global_row_number,
)
from airtally.session import overridden
from tests.builders import make_df, collect_rows, collect_values


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Disable AQE partition coalescing so that small sorts still span multiple partitions."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_global_row_number_follows_sort_order_across_partitions(spark):
    ranked_df = with_global_row_number(
        spark.range(1000), [(F.col("id") % 7).desc(), "id"]
    )
    expected = sorted(range(1000), key=lambda n: (-(n % 7), n))
    assert ranked_df.select(F.spark_partition_id()).distinct().count() > 1
    assert ranked_df.collect() == [
        (n, position) for position, n in enumerate(expected, 1)
    ]


def test_global_row_number_handles_empty_input(spark):
    assert with_global_row_number(spark.range(0), ["id"]).collect() == []


def test_top_returns_rows_in_rank_order(spark):
    assert top(spark.range(100), [F.desc("id")], 3).collect() == [
        (1, 99),
        (2, 98),
        (3, 97),
    ]


@pytest.mark.parametrize(
    ("n_rows", "size", "expected"),
    [(5, 2, [[0, 1], [2, 3], [4]]), (3, None, [[0, 1, 2]]), (0, None, []), (0, 2, [])],
)
def test_iter_batches_splits_rows_by_size(spark, n_rows, size, expected):
    assert [
        collect_values(batch, "id")
        for batch in iter_batches(spark.range(n_rows), ["id"], size)
    ] == expected


def test_exact_median_handles_large_and_small_groups(spark):
    rng = Random(3)
    groups = {
        "large": [float(rng.randrange(50)) for _ in range(3000)],
        "even": [1.0, 4.0],
        "single": [9.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("even", None),
        ("none", None),
    ]
    result_df = exact_median(
        make_df(spark, "key string, value double", rows), ["key"], "value", "median"
    )
    assert dict(collect_rows(result_df)) == {
        key: median(values) for key, values in groups.items()
    }
