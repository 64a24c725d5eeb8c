"""Spark session settings."""

from __future__ import annotations

import sys
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# These settings affect performance on large inputs, not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Response bodies reach about 300 KB, so the default of 4096 rows would use about 1 GB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_OVERRIDE_LOCK = threading.RLock()
_SHARED_OVERRIDES: dict[tuple, tuple[dict, int]] = {}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("airtally").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Holds a lock throughout, so keep the ``with`` block short."""
    with _OVERRIDE_LOCK:
        previous = _swap_settings(spark, settings)
        try:
            yield
        finally:
            _swap_settings(spark, previous)


@contextmanager
def jointly_overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings for a long-running block, without blocking other threads.

    Only use settings that are safe for concurrent work. The override is reference-counted and is reverted
    when the last thread exits.
    """
    key = (spark, *settings.items())
    with _OVERRIDE_LOCK:
        previous, ref_count = _SHARED_OVERRIDES.get(key) or (
            _swap_settings(spark, settings),
            0,
        )
        _SHARED_OVERRIDES[key] = previous, ref_count + 1
    try:
        yield
    finally:
        with _OVERRIDE_LOCK:
            previous, ref_count = _SHARED_OVERRIDES.pop(key)
            if ref_count > 1:
                _SHARED_OVERRIDES[key] = previous, ref_count - 1
            else:
                _swap_settings(spark, previous)


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _swap_settings(
    spark: SparkSession, settings: dict[str, str | None]
) -> dict[str, str | None]:
    """Apply settings, unsetting those that are ``None``, and return their previous values."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
    return previous
