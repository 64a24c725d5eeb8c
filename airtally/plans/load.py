"""Full loads that create or overwrite the readings table.

CSV files have no arrival order, so when lines conflict on a sensor-hour, the first by file name and line number
is treated as the first arrival.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airtally.config import MAX_PAGES, Selection
from airtally.operators.counts import top_sensors
from airtally.operators.csv_checks import (
    BAD_SHAPE,
    BAD_TYPE,
    GOOD,
    validate_lines,
    headers,
)
from airtally.plans import layouts
from airtally.plans.extract import extract_to_csv
from airtally.plans.ledger import Clock, Ledger, utc_now
from airtally.scratch import Scratch
from airtally.sources import csv_files
from airtally.sources.tables import Layout, Table, drop_table

log = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """Raised when a load fails a validation check."""


@dataclass(frozen=True)
class LoadReport:
    """Counts of rows loaded and lines quarantined by a bulk load."""

    rows_loaded: int
    bad_lines: int


def replace_readings(rows: DataFrame, table: str, gathered: bool = False) -> Table:
    """Overwrite the readings table with ``rows``, creating it partitioned by month if it does not exist.

    Set ``gathered`` to skip the shuffle for rows already partitioned by ``arrivals.repartition_by_time_range``.
    """
    readings = Table(rows.sparkSession, table, layouts.READINGS).ensure()
    readings.replace(with_loaded_by(rows), gathered)
    return readings


def with_loaded_by(rows: DataFrame) -> DataFrame:
    """Add a null ``loaded_by`` column if it is missing, which marks the rows as bulk loaded."""
    return (
        rows
        if "loaded_by" in rows.columns
        else rows.withColumn("loaded_by", F.lit(None).cast("string"))
    )


def validate_csv_lines(
    spark: SparkSession, csv_folder: str, scratch: Scratch, with_text: Column
) -> DataFrame:
    """Return the non-header CSV lines under a folder, with line numbers, parsed readings and validation ``outcome``.

    Lines are parsed once and materialized. The raw ``line`` text is retained only where ``with_text`` is true.
    """
    lines = csv_files.read_lines(spark, csv_folder)
    validated = validate_lines(lines, headers(csv_files.get_first_lines(lines)))
    materialized = scratch.snapshot(
        validated.withColumn("line", F.when(with_text, F.col("line")))
    )
    return csv_files.with_line_numbers(materialized).filter(F.col("line_no") != 1)


def bulk_load(
    spark: SparkSession, csv_folder: str, table: str, max_bad_share: float = 1.0
) -> LoadReport:
    """Create or overwrite the readings table with the valid lines of the CSV files under a folder.

    Columns may be in any order. All lines are validated first, and invalid ones are quarantined with their file name
    and line number. Raises ``LoadError`` without changing the table if the invalid fraction exceeds ``max_bad_share``
    (never, by default), or if the table has rows and the folder has no files, which usually indicates a wrong path.
    """
    is_invalid = F.col("outcome").isin(BAD_SHAPE, BAD_TYPE)
    is_valid = F.col("outcome") == GOOD
    if not csv_files.read_lines(spark, csv_folder).inputFiles():
        _guard_against_empty_overwrite(
            spark, table, f"there are no files in {csv_folder}"
        )
    with Scratch(spark) as scratch:
        lines = validate_csv_lines(spark, csv_folder, scratch, is_invalid)
        counts = Observation()
        observed = lines.observe(
            counts,
            F.count_if(is_valid).alias("rows_loaded"),
            F.count_if(is_invalid).alias("bad_lines"),
        )
        bad_lines_table = Table(
            spark, layouts.bad_lines_table_name(table), layouts.REJECTED_LINES
        ).ensure()
        bad_lines_table.top_up(
            scratch.snapshot(
                observed.filter(is_invalid).select(*bad_lines_table.read().columns)
            )
        )

        report = LoadReport(**counts.get)
        n_lines = report.rows_loaded + report.bad_lines
        if report.bad_lines > max_bad_share * n_lines:
            summary = f"{report.rows_loaded} of {n_lines} lines are good"
            raise LoadError(
                f"{table} was not replaced: {summary}; the others are in {bad_lines_table.name}"
            )
        replace_readings(lines.filter(is_valid), table)
    log.info(
        "loaded %d rows into %s; set %d lines aside",
        report.rows_loaded,
        table,
        report.bad_lines,
    )
    return report


def load_with_inferred_schema(
    spark: SparkSession, csv_path: str, table: str, multi_line: bool = False
) -> LoadReport:
    """Create or replace ``table`` from CSV files that share a schema, inferring the column types.

    The files are read in full before the existing table is dropped, so a malformed line leaves it unchanged.
    """
    with Scratch(spark) as scratch:
        rows = csv_files.read_csv_inferred(spark, csv_path, multi_line)
        if spark.catalog.tableExists(table):
            rows = scratch.snapshot(rows)
            drop_table(spark, table)
        target = Table(spark, table, Layout(rows.schema.toDDL())).ensure()
        target.append(rows)
    report = LoadReport(rows_loaded=target.read().count(), bad_lines=0)
    log.info(
        "loaded %d rows into %s as %s", report.rows_loaded, table, target.layout.columns
    )
    return report


def backfill(
    sites: DataFrame,
    responses: DataFrame,
    folder: str,
    table: str,
    ledger_table: str,
    selection: Selection = Selection(),
    page_cap: int = MAX_PAGES,
    clock: Clock = utc_now,
    allow_empty: bool = False,
) -> DataFrame:
    """Extract to CSV, overwrite the readings table from those files, and return the top ten sensors by row count.

    The counts of entries read, lines staged and rows loaded are computed independently and must reconcile. An empty
    extract overwrites a non-empty table only if ``allow_empty`` is set.
    """
    spark = responses.sparkSession
    extract = extract_to_csv(
        sites, responses, folder, ledger_table, selection, page_cap, clock
    )
    with Ledger(spark, ledger_table, clock).track("backfill_load", notes=table) as run:
        if extract.rows_staged != extract.entries_read:
            raise LoadError(
                f"{extract.entries_read} entries were read, but {extract.rows_staged} lines staged"
            )
        if not extract.rows_staged and not allow_empty:
            _guard_against_empty_overwrite(spark, table, "the extract has no rows")
        with Scratch(spark) as scratch:
            staged = csv_files.with_ingest_seq(
                csv_files.read_readings_csv(spark, folder, per_extract=True), scratch
            )
            run.record(replace_readings(staged, table).read())
        if run.rows_inserted != extract.rows_staged:
            raise LoadError(
                f"{extract.rows_staged} lines were staged, but {run.rows_inserted} rows loaded"
            )
    return get_top_sensors(spark, table).withColumn(
        "table_rows", F.lit(run.rows_inserted).cast("bigint")
    )


def get_top_sensors(spark: SparkSession, table: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` sensors by row count in the given table or view."""
    return top_sensors(spark.table(table), n)


def _guard_against_empty_overwrite(spark: SparkSession, table: str, why: str) -> None:
    if (
        spark.catalog.tableExists(table)
        and not Table(spark, table, layouts.READINGS).ensure().read().isEmpty()
    ):
        raise LoadError(f"{table} was not replaced: {why}")
    log.warning("%s stays empty: %s", table, why)
