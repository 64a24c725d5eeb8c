"""Append-only job ledger. Each run appends a ``RUNNING`` row when it starts and a final status row when it ends."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.names import job_id
from airtally.functions.times import from_micros
from airtally.schemas import (
    FAILED,
    JOB_LEDGER,
    LEDGER_REQUIRED_COLUMNS,
    LEDGER_TYPES,
    RUNNING,
    SUCCESS,
)
from airtally.sources.tables import Layout, Table

log = logging.getLogger(__name__)

LEDGER_LAYOUT = Layout(JOB_LEDGER)

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current UTC time. Used as the default clock."""
    return datetime.now(UTC)


class MissingRequiredValue(ValueError):
    """Raised when a ledger row has a null in a required column."""


def load_metric_aggregates() -> list[Column]:
    """Return aggregate expressions for the row count and source time range of inserted readings."""
    return [
        F.count("*").alias("rows_inserted"),
        F.min("datetime_from_utc").alias("source_start_time"),
        F.max("datetime_to_utc").alias("source_end_time"),
    ]


def run_metric_aggregates() -> list[Column]:
    """Return the load metrics for ``Run.note``, in epoch microseconds because collected timestamps lose their time zone."""
    return [
        F.count("*").alias("n_rows"),
        F.unix_micros(F.min("datetime_from_utc")).alias("first_micros"),
        F.unix_micros(F.max("datetime_to_utc")).alias("last_micros"),
    ]


@dataclass
class Run:
    """An in-progress run and the values to write to its final ledger row."""

    job_name: str
    start_time: datetime
    notes: str | None = None
    rows_inserted: int | None = None
    source_start_time: datetime | None = None
    source_end_time: datetime | None = None

    @property
    def label(self) -> str:
        """The run identifier written to the ``loaded_by`` column of inserted rows."""
        return f"{self.job_name}@{self.start_time.isoformat()}"

    def note(
        self, n_rows: int, first_micros: int | None, last_micros: int | None
    ) -> None:
        """Set the row count and source time range of the readings inserted by this run."""
        self.rows_inserted = n_rows
        self.source_start_time, self.source_end_time = from_micros(
            first_micros
        ), from_micros(last_micros)

    def record(self, inserted: DataFrame) -> None:
        """Compute load metrics from the inserted readings and store them on this run."""
        self.note(*inserted.agg(*run_metric_aggregates()).first())


class Ledger:
    """A job ledger backed by ``table``. The table and its database are created if they do not exist."""

    def __init__(self, spark: SparkSession, table: str, clock: Clock = utc_now) -> None:
        self.table = Table(spark, table, LEDGER_LAYOUT).ensure()
        self.clock = clock

    def append(self, df: DataFrame) -> None:
        """Append rows, filling missing columns with null. Nothing is written if any row lacks a required value.

        Parquet tables accept ``NOT NULL`` constraints but do not enforce them, so they are validated here.
        """
        conformed = _conform_to_ledger_schema(df)
        if invalid_row := conformed.filter(
            " or ".join(f"{name} is null" for name in LEDGER_REQUIRED_COLUMNS)
        ).first():
            self._check(invalid_row.asDict())
        self.table.append(conformed)

    def successes(self) -> DataFrame:
        """Return the final ledger rows of successful runs."""
        return self.table.read().filter(F.col("status") == SUCCESS)

    def open_all(self, runs: DataFrame) -> None:
        """Record the start of multiple runs, given as a DataFrame of ledger columns."""
        self.append(runs.withColumn("status", F.lit(RUNNING)))

    def close_all(self, runs: DataFrame, error: BaseException | None = None) -> None:
        """Record the end of multiple runs: ``FAILED`` with the message if ``error`` is given, otherwise ``SUCCESS``."""
        self.append(runs.withColumns(self._outcome(error)))

    def open(self, job_name: str, notes: str | None = None) -> Run:
        """Record the start of a run."""
        run = Run(job_name, self.clock(), notes)
        self._append_run(run, {"status": F.lit(RUNNING)})
        log.info("%s started", run.label)
        return run

    def close(self, run: Run, error: BaseException | None = None) -> None:
        """Record the end of a run, marking it as failed if ``error`` is given."""
        self._append_run(run, self._outcome(error))
        log.info("%s %s", run.label, "succeeded" if error is None else "failed")

    @contextmanager
    def track(self, job_name: str, notes: str | None = None) -> Iterator[Run]:
        """Track a run for the duration of a ``with`` block. On an exception, mark the run as failed and re-raise."""
        run = self.open(job_name, notes)
        try:
            yield run
        except BaseException as error:
            self.close(run, error)
            raise
        self.close(run)

    def _append_run(self, run: Run, status_columns: dict[str, Column]) -> None:
        self._check(vars(run))
        values = {
            name: F.lit(value) for name, value in vars(run).items() if value is not None
        } | status_columns
        row = self.table.spark.range(1, numPartitions=1).withColumns(
            values | {"job_id": job_id(values["start_time"])}
        )
        self.table.append(_conform_to_ledger_schema(row))

    def _outcome(self, error: BaseException | None) -> dict[str, Column]:
        status, message = (
            (SUCCESS, None)
            if error is None
            else (FAILED, f"{type(error).__name__}: {error}")
        )
        return {
            "status": F.lit(status),
            "error_message": F.lit(message),
            "end_time": F.lit(self.clock()),
        }

    def _check(self, values: dict[str, object]) -> None:
        if missing := ", ".join(
            name
            for name in LEDGER_REQUIRED_COLUMNS
            if name in values and values[name] is None
        ):
            raise MissingRequiredValue(
                f"{self.table.name} refuses a row without {missing}; nothing was written"
            )


def _conform_to_ledger_schema(df: DataFrame) -> DataFrame:
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"cast({name if name in input_columns else 'null'} as {dtype}) as {name}"
            for name, dtype in LEDGER_TYPES.items()
        )
    )
