"""Numeric predicates, ratios and aggregates."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INFINITY = float("inf")


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark treats NaN as greater than infinity."""
    return (value > -_INFINITY) & (value < _INFINITY)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def is_valid_concentration(value: Column) -> Column:
    """Check that a concentration is finite and non-negative."""
    return (value >= 0) & (value < _INFINITY)


def round_for_comparison(value: Column | str) -> Column:
    """Round to six decimal places so that floating-point summation order does not affect comparisons."""
    return F.round(value, 6)


def exceeds_limit(col_name: str, limit: float) -> Column:
    """Check whether a rounded column exceeds ``limit``. A cheap pre-check skips the slow rounding for most rows."""
    return (F.col(col_name) > limit - 1e-6) & (round_for_comparison(col_name) > limit)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator) * 100


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: return the mean of ``value`` weighted by ``weight``."""
    return F.try_divide(F.sum(value * weight), F.sum(weight))


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def array_size_or_zero(array_col: Column | str) -> Column:
    """Return the length of an array, or 0 if the array is null."""
    return F.coalesce(F.array_size(array_col), F.lit(0))


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal from JSON, because ``F.lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
