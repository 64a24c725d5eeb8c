"""Record fetch runs in the job ledger based on their request outcomes."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.names import job_id
from airtally.operators import paging
from airtally.plans import layouts
from airtally.plans.ledger import Clock, Ledger, utc_now
from airtally.schemas import FAILED, RUN_KEY, RUNNING, SUCCESS
from airtally.scratch import checkpoint
from airtally.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClosedRuns:
    """Closed fetch runs with their metrics and the ``status`` and ``error_message`` recorded in the ledger."""

    runs: DataFrame

    @property
    def failed(self) -> DataFrame:
        """The failed runs, which need to be retried."""
        return self.runs.filter(F.col("status") == FAILED)


def close_fetch_runs(
    responses: DataFrame, ledger_table: str, warnings_table: str, clock: Clock = utc_now
) -> ClosedRuns:
    """Open and close one ledger run per extract and endpoint, without modifying the landed responses.

    A run fails if all its requests failed, or if any listing page failed, since all downstream steps need the listing.
    Each failed request is recorded in ``warnings_table``. Runs already closed in the ledger are left unchanged.
    """
    spark, key = responses.sparkSession, list(RUN_KEY)
    ledger = Ledger(spark, ledger_table, clock)
    requests = checkpoint(paging.get_request_outcomes(responses))
    Table(spark, warnings_table, layouts.FAILED_REQUESTS).ensure().top_up(
        requests.filter("lost")
    )

    job_name = F.concat_ws("/", F.lit("fetch"), F.url_encode("endpoint"), "extract_id")
    job_cols = {"job_name": job_name, "job_id": job_id(F.col("start_time"))}
    runs = checkpoint(paging.summarise_run_outcomes(requests).withColumns(job_cols))
    ledger.open_all(checkpoint(runs.join(ledger.table.read(), key, "left_anti")))

    def read_closed_runs() -> DataFrame:
        return (
            ledger.table.read()
            .filter(F.col("status") != RUNNING)
            .select(*key, "status", "error_message")
        )

    is_failed = F.col("reason") != paging.SOME_LOST
    http_status = F.coalesce(F.col("last_http_status").cast("string"), F.lit("none"))
    outcome_cols = {
        "status": F.when(is_failed, FAILED).otherwise(SUCCESS),
        "error_message": F.when(
            is_failed,
            F.format_string("%s; the last HTTP status was %s", "reason", http_status),
        ),
        "notes": F.format_string("%d of %d requests lost", "n_lost", "n_requests"),
        "end_time": F.lit(clock()),
    }
    ledger.append(
        checkpoint(runs.join(read_closed_runs(), key, "left_anti")).withColumns(
            outcome_cols
        )
    )

    closed_runs = ClosedRuns(runs.join(read_closed_runs(), key))
    if n_failed := closed_runs.failed.count():
        log.warning(
            "%d fetch runs failed; their lost requests are in %s",
            n_failed,
            warnings_table,
        )
    return closed_runs
