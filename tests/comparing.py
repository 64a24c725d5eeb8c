"""Helpers for comparing a DataFrame against reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import inspect
import os
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from airtally.queries import get_all_queries

QUERIES = get_all_queries()
REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def run_concurrently(
    check: Callable[..., None], cases: Iterable[tuple[Hashable, ...]]
) -> dict[tuple, Future]:
    """Run ``check`` on the cases in a thread pool and return a future per case. A small query uses only one core."""
    with ThreadPoolExecutor(min(os.cpu_count(), 8)) as pool:
        return {case: pool.submit(check, *case) for case in cases}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement in DuckDB and return the sorted rows."""
    with connect_duckdb(data_dir) as connection:
        return sorted(
            zip(
                *(
                    column.to_pylist()
                    for column in connection.sql(statement).to_arrow_table().columns
                )
            )
        )


def assert_query_matches(spark: SparkSession, name: str, data_dir: str) -> None:
    """Assert that the named query returns the same result as its reference SQL."""
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, REFERENCE_SQL[name])


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the SQL result, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        assert_same_table(df.toArrow(), connection.sql(statement).to_arrow_table())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, allowing for floating-point summation error."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(f"{name} differs: {actual_row} != {expected_row}")


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by floats cast to float32 to mask rounding error, then by full precision."""
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_cols = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    sort_cols = [
        *exact_cols,
        *(column.cast(pa.float32()) for column in float_cols),
        *float_cols,
    ]
    sort_keys = pa.table({str(index): column for index, column in enumerate(sort_cols)})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
