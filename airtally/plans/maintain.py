"""Table maintenance: cleaning, compaction and merges."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.operators.arrivals import (
    deduplicate_by_first_arrival,
    has_sensor_hour_key,
    last_per_key,
    union_by_name,
)
from airtally.operators.quality import MIN_COVERAGE_PCT, with_reject_reason
from airtally.plans import layouts
from airtally.plans.load import replace_readings, with_loaded_by
from airtally.plans.push import quarantine_null_keys
from airtally.schemas import READING_COLUMNS, READING_KEY
from airtally.scratch import Scratch
from airtally.sources.responses import read_sites
from airtally.sources.tables import Layout, Table

log = logging.getLogger(__name__)

INSERTED = "inserted"
UPDATED = "updated"
REPLACED = "replaced"
KEPT = "kept"


@dataclass(frozen=True)
class CompactionReport:
    """Counts of rows retained and removed by a compaction."""

    rows_kept: int
    repeats_removed: int
    null_keys: int


def clean(
    hourly: DataFrame, table: str, min_coverage: float = MIN_COVERAGE_PCT
) -> dict[str, int]:
    """Overwrite ``table``, which may also be the source, with the valid rows and return reject counts by reason.

    Invalid rows are first appended to the rejects table, skipping any that it already contains.
    """
    spark = hourly.sparkSession
    is_valid = F.col("reject_reason").isNull()
    validated = with_reject_reason(with_loaded_by(hourly), min_coverage)
    with Scratch(spark) as scratch:
        rejected = scratch.snapshot(validated.filter(~is_valid))
        Table(
            spark, layouts.rejects_table_name(table), layouts.REJECTED_READINGS
        ).ensure().top_up(rejected)
        counts = dict(rejected.groupBy("reject_reason").count().collect())
    readings = Table(spark, table, layouts.READINGS).ensure()
    readings.rewrite(validated.filter(is_valid), readings.partitions())
    log.info("cleaned into %s; rejects by reason: %s", table, counts)
    return counts


def compact(
    spark: SparkSession, table: str, months: Sequence[str] = ()
) -> CompactionReport:
    """Deduplicate a readings table in place, keeping the first arrival of each sensor-hour.

    Pass ``months`` (e.g. ``2025-07``) to rewrite only those partitions. Rows with null keys are quarantined.
    """
    readings = Table(spark, table, layouts.READINGS).ensure()
    partitions = [
        partition
        for partition in readings.partitions()
        if not months or partition.split("/")[0] in months
    ]

    def read_partitions() -> DataFrame:
        return readings.read(partitions if months else None)

    def rewrite_partitions(deduplicated: DataFrame) -> DataFrame:
        readings.rewrite(deduplicated, partitions)
        return read_partitions()

    if months and layouts.READING_MONTH_PARTITION.name not in read_partitions().columns:
        raise ValueError(
            f"{table} is not split by month, and can only be compacted whole"
        )
    return _compact(read_partitions(), table, rewrite_partitions)


def compact_into(source: DataFrame, table: str) -> CompactionReport:
    """Overwrite the month-partitioned ``table`` with the first arrival of each sensor-hour in ``source``."""
    return _compact(
        source, table, lambda deduplicated: replace_readings(deduplicated, table).read()
    )


def merge_revisions(staged: DataFrame, table: str) -> dict[str, int]:
    """Upsert the latest staged row for each sensor-hour and return row counts by action.

    Only changed partitions are rewritten, once each, and an interrupted merge loses no data.
    Staged rows with null keys are quarantined.
    """
    join_keys = list(READING_KEY)
    payload = F.struct(*(name for name in READING_COLUMNS if name not in join_keys))
    readings = Table(staged.sparkSession, table, layouts.READINGS).ensure()
    quarantine_null_keys(staged, table)
    valid_rows = staged.filter(has_sensor_hour_key()).select(
        "ingest_seq", *READING_COLUMNS
    )
    existing = (
        readings.footprint(valid_rows)
        .near.groupBy(*join_keys)
        .agg(F.min_by(payload, "ingest_seq").alias("stored"))
    )
    action = F.when(F.col("stored").isNull(), INSERTED).when(
        ~payload.eqNullSafe(F.col("stored")), UPDATED
    )
    changes = (
        last_per_key(valid_rows, join_keys, ["ingest_seq"])
        .join(existing, join_keys, "left")
        .withColumns({"action": action, "loaded_by": F.lit("merge_revisions")})
        .filter(F.col("action").isNotNull())
        .drop("stored")
    )
    return _apply_changes(changes, readings)


def merge_site_listing(responses: DataFrame, table: str) -> dict[str, int]:
    """Upsert each site's latest listing into ``table``, replacing the whole row, and return row counts by action.

    Listings are partial, so sites missing from them are retained.
    """
    sites_table = Table(responses.sparkSession, table, layouts.SITES).ensure()
    order_by = ["response_id", "position"]
    latest = last_per_key(
        read_sites(responses).filter(F.col("id").isNotNull()), ["id"], order_by
    ).drop(*order_by)
    existing = (
        sites_table.read().select("id", F.lit(REPLACED).alias("action")).distinct()
    )
    changes = latest.join(existing, "id", "left").fillna({"action": INSERTED})
    return _apply_changes(changes, sites_table)


def with_last_action(table: Table) -> DataFrame:
    """Return the table's rows with the ``action`` that the latest merge applied to each.

    Only rows that could match a change are joined to the change log, to avoid shuffling the rest of the table.
    """
    join_keys = list(table.layout.key)
    actions = _get_change_log_table(table).read().select(*join_keys, "action")
    candidates, unaffected = table.near_and_far(table.read(), actions)
    return union_by_name(
        candidates.join(actions, join_keys, "left"), unaffected
    ).fillna({"action": KEPT})


def _compact(
    source: DataFrame, table: str, write: Callable[[DataFrame], DataFrame]
) -> CompactionReport:
    """Deduplicate ``source``. The ``write`` callback must persist the result and return it as read back from storage."""
    n_keyed, n_null_keys = source.agg(
        F.count_if(has_sensor_hour_key()), F.count_if(~has_sensor_hour_key())
    ).first()
    quarantine_null_keys(source, table)
    n_written = write(deduplicate_by_first_arrival(source)).count()
    report = CompactionReport(n_written, n_keyed - n_written, n_null_keys)
    log.info("compacted %s: %s", table, report)
    return report


def _apply_changes(changes: DataFrame, table: Table) -> dict[str, int]:
    change_log = _get_change_log_table(table).ensure()
    change_log.replace(changes)
    counts = dict(change_log.read().groupBy("action").count().collect())
    if counts:
        table.upsert(change_log.read().drop("action"))
    log.info("merged into %s: %s", table.name, counts)
    return counts


def _get_change_log_table(table: Table) -> Table:
    return Table(
        table.spark,
        layouts.change_log_table_name(table.name),
        Layout(f"{table.layout.columns}, action string"),
    )
