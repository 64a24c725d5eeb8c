"""Table partitioning strategies.

Each partitioner derives a ``value`` from a row and formats it as a ``label``, a string that is safe in paths and
SQL. The label is stored in a separate partition column, so the data files keep all of the original columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.balance import get_cluster_parallelism
from airtally.functions.times import utc_day

UNDATED_PARTITION = "undated"

NUM_BUCKETS_KEY = "spark.airtally.buckets"
_TASKS_PER_BUCKET = 128


@dataclass(frozen=True)
class Period:
    """Partition by the UTC ``year``, ``month`` or ``date`` of a date or timestamp column, e.g. ``2025-07``."""

    unit: str
    source: str

    @property
    def name(self) -> str:
        return f"utc_{self.unit}"

    def value(self, df: DataFrame) -> Column:
        day = (
            F.col(self.source)
            if dict(df.dtypes)[self.source] == "date"
            else utc_day(self.source)
        )
        return day if self.unit == "date" else F.trunc(day, self.unit)

    def label(self, value: Column) -> Column:
        pattern = {"year": "yyyy", "month": "yyyy-MM", "date": "yyyy-MM-dd"}[self.unit]
        return F.coalesce(F.date_format(value, pattern), F.lit(UNDATED_PARTITION))


@dataclass(frozen=True)
class Buckets:
    """Partition by the hash of a column, so updating a few sensors touches only a small part of each period."""

    source: str
    count: int

    name = "bucket"

    def value(self, df: DataFrame) -> Column:
        return F.pmod(F.xxhash64(F.col(self.source).cast("string")), self.count)

    def label(self, value: Column) -> Column:
        return value.cast("string")


@dataclass(frozen=True)
class Folders:
    """Partition by a string column's prefix before any ``/`` or ``~``. The suffix names a part of the same extract."""

    source: str

    @property
    def name(self) -> str:
        return f"{self.source}_folder"

    def value(self, df: DataFrame) -> Column:
        return F.col(self.source)

    def label(self, value: Column) -> Column:
        sanitized = F.regexp_replace(
            F.regexp_extract(value, "^[^/~]{0,100}", 0), r"[^\w.-]", "_"
        )
        return F.when(sanitized != "", sanitized).otherwise("unnamed")


Partitioner = Period | Buckets | Folders


def get_default_num_buckets(spark: SparkSession) -> int:
    """Return the bucket count for a new table: ``spark.airtally.buckets`` if set, else scaled to the cluster size."""
    return int(
        spark.conf.get(NUM_BUCKETS_KEY, None)
        or max(get_cluster_parallelism(spark) // _TASKS_PER_BUCKET, 1)
    )
