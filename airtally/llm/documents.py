"""Helpers for keying documents and joining per-document results back to the input rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.scratch import Scratch, new_scratch_path
from airtally.session import jointly_overridden
from airtally.sources.datasets import get_table_path

# Composite key that identifies a document in intermediate tables. Neither column is ever null.
DOC_KEY = ("id", "version")
DOC_KEY_SCHEMA = "id bigint, version bigint"

NULL_ID_SENTINEL = 2**63 - 1

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: each is copied several times on its way to a Python worker, which has no memory limit.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a data directory without enforcing a schema."""
    return spark.read.parquet(get_table_path(spark, data_dir, table))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def doc_key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns: the document id, and a text hash to disambiguate duplicate ids."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(text_or_empty()).alias("version"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``DOC_KEY`` columns and ``text``."""
    return docs.select(*doc_key_columns(), text_or_empty().alias("text"))


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def join_on_doc_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to ``results``, which must have at most one row per ``DOC_KEY``.

    Results grow with the corpus, and their compressed size is a poor estimate of their in-memory size, so they are
    never broadcast. A shuffle hash join is used instead, which also avoids sorting the documents.
    """
    join_keys = [unique_column_name() for _ in DOC_KEY]
    result_cols = [column for column in results.columns if column not in DOC_KEY]
    keyed_docs = docs.withColumns(dict(zip(join_keys, doc_key_columns()))).drop(
        *result_cols
    )
    results = results.withColumnsRenamed(dict(zip(DOC_KEY, join_keys))).hint(
        "shuffle_hash"
    )
    return keyed_docs.join(results, join_keys, how).drop(*join_keys)


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as top-level columns."""
    temp_name = unique_column_name()
    docs = docs.withColumn(temp_name, struct)
    return docs.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in docs.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``, avoiding per-element evaluation in array functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def stored(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory and read it back.

    The files are kept for the lifetime of ``scratch``, or indefinitely if it is omitted. They survive executor
    loss, so the upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = scratch.new_path() if scratch else new_scratch_path(spark)
    with jointly_overridden(spark, _STEP_SPARK_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
