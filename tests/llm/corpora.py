"""Helpers for building small test corpora. All texts generated here are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n",
    "\n\n",
    "a",
    "É é İ ß",
    "\x00\x1c\x85\xa0  ",
    "😀" * 70,
    "中文，没有空格。" * 20,
)

_SYLLABLES = ("ka", "lo", "mi", "ne", "pu", "ra", "sé", "ti", "vo", "zü", "an", "el")


def prose(rng: Random, n_words: int) -> str:
    """Generate random text from a synthetic vocabulary of about 20,000 words."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a three-partition documents DataFrame with ``doc_id`` numbered from 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).repartition(3)


def load_texts(data_dir: str, table: str = "documents") -> dict[int, str]:
    """Load the texts of a sample table, keyed and sorted by its first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
