"""Predefined queries, each running one report or job with default arguments against a data directory.

A query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that run a job do so in a
``Sandbox`` and never write to the data directory. Where the result can be expressed in SQL, the ``<NAME>_SQL``
constant below the function holds the equivalent DuckDB query; the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "responses",
    "extracts",
    "csv_files",
    "loads",
    "runs",
    "sites",
    "completeness",
    "quality",
    "levels",
    "modelling",
    "streams",
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
