"""Extract jobs: flatten landed pages of hourly readings and write them to staging files."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import count, islice, takewhile
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import schemas
from airtally.balance import broadcast_if_small
from airtally.config import BACKFILL_RANGE, MAX_PAGES, Selection, TimeRange
from airtally.functions.times import in_time_range
from airtally.operators import paging
from airtally.operators.arrivals import last_per_key
from airtally.operators.ranking import iter_batches
from airtally.operators.sites import select_sensor_ids
from airtally.plans.ledger import Clock, Ledger, utc_now
from airtally.schemas import READING_COLUMNS
from airtally.scratch import Scratch, checkpoint, path_exists
from airtally.sources.csv_files import read_readings_csv, write_readings_csv

log = logging.getLogger(__name__)

_PROGRESS = "batch int, extract_id string, sensor_id bigint, saved_up_to bigint, finished boolean"


@dataclass(frozen=True)
class ExtractReport:
    """Extract metrics: entries read, staged row and column counts, and fetch counts by stop reason."""

    entries_read: int
    rows_staged: int
    n_columns: int
    fetches: dict[str, int]


def extract_to_csv(
    sites: DataFrame,
    responses: DataFrame,
    folder: str,
    ledger_table: str,
    selection: Selection = Selection(),
    page_cap: int = MAX_PAGES,
    clock: Clock = utc_now,
) -> ExtractReport:
    """Stage the selected sensors' readings as CSV, one folder per extract, tracked as a single ledger run.

    If a sensor's fetch fails, its earlier pages are kept and other sensors are unaffected. Reruns overwrite the files.
    """
    spark = responses.sparkSession
    with Ledger(spark, ledger_table, clock).track(
        "extract_to_csv", notes=folder
    ) as run, Scratch(spark) as scratch:
        pages = scratch.snapshot(
            paging.get_page_status(
                responses, page_cap, only=select_sensor_ids(sites, selection)
            )
        )
        write_readings_csv(
            paging.entries_read(responses, pages),
            folder,
            per_extract=True,
            order=paging.ENTRY_ORDER,
        )
        run.record(read_readings_csv(spark, folder, per_extract=True))
        entries_read, fetch_counts = _summarise_fetches(pages, page_cap)

    report = ExtractReport(
        entries_read, run.rows_inserted, len(READING_COLUMNS), fetch_counts
    )
    log.info(
        "staged %d rows of %d columns in %s",
        report.rows_staged,
        report.n_columns,
        folder,
    )
    return report


@dataclass(frozen=True)
class NamedExtract:
    """A CSV extract staged in a subfolder of ``staging_folder`` named after its prefix, region and time range."""

    staging_folder: str
    prefix: str = "air_hourly"
    region: str = "ca"
    time_range: TimeRange = BACKFILL_RANGE

    @property
    def name(self) -> str:
        """The extract name, ``prefix_region_yyyyMMdd_to_yyyyMMdd``, with ``open`` for a missing bound."""
        start, end = (
            f"{bound:%Y%m%d}" if bound else "open"
            for bound in (self.time_range.start, self.time_range.end)
        )
        return f"{self.prefix}_{self.region}_{start}_to_{end}"

    @property
    def folder(self) -> str:
        """The output folder for this extract."""
        return f"{self.staging_folder}/{quote(self.name, safe='')}"

    def stage(
        self,
        sites: DataFrame,
        responses: DataFrame,
        selection: Selection = Selection(),
        page_cap: int = MAX_PAGES,
    ) -> dict[str, int]:
        """Overwrite only this extract's files and return the fetch counts by stop reason."""
        with Scratch(responses.sparkSession) as scratch:
            pages = scratch.snapshot(
                paging.get_page_status(
                    responses, page_cap, select_sensor_ids(sites, selection)
                )
            )
            entries = paging.entries_read(responses, pages).filter(
                in_time_range(F.col("datetime_from_utc"), self.time_range)
            )
            write_readings_csv(entries, self.folder, order=paging.ENTRY_ORDER)
            return _summarise_fetches(pages, page_cap)[1]


class ResumableExtract:
    """A long-running extract that is written to ``folder`` in batches and can resume after an interruption.

    Each batch writes its readings, then a progress file listing its sensors. Writing the progress commits the
    batch; a partially written batch is invisible to readers and is overwritten by the next run.
    Progress is tracked per extract, so a sensor completed in one extract is still processed in later ones. An
    incomplete fetch is rewritten in full when new responses land for it, and its latest batch supersedes the rest.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def run(
        self,
        responses: DataFrame,
        save_interval: int,
        page_cap: int = MAX_PAGES,
        max_batches: int | None = None,
    ) -> int:
        """Save pending sensors in batches of ``save_interval`` and return the number of batches written.

        Sensors are processed in arrival order, so each batch can skip the input files of all other batches.
        ``max_batches`` ends the run early, for instance to fit a maintenance window.
        """
        responses = paging.filter_hourly_responses(responses)
        is_up_to_date = F.col("finished") | (F.col("saved_up_to") >= F.col("last_id"))
        pending = (
            responses.groupBy(*paging.FETCH_KEY)
            .agg(
                F.min("response_id").alias("first_id"),
                F.max("response_id").alias("last_id"),
            )
            .join(self.progress(), list(paging.FETCH_KEY), "left")
            .filter(~is_up_to_date.eqNullSafe(True))
            .select(*paging.FETCH_KEY, "first_id", "last_id")
        )
        first_batch_id = batch_id = len(self._saved_batches())
        for batch in islice(
            iter_batches(pending, ["first_id"], save_interval), max_batches
        ):
            self._save(batch_id, batch, responses, page_cap)
            log.info("saved batch %d in %s", batch_id, self._folder)
            batch_id += 1
        return batch_id - first_batch_id

    def readings(self) -> DataFrame:
        """Return the saved readings with ``extract_id``. A push skips duplicates, so it can read ``<folder>/readings``."""
        saved = self._read(
            "readings", f"batch int, extract_id string, {schemas.HOURLY}"
        )
        version_key = [*paging.FETCH_KEY, "batch"]
        superseded = (
            self._read("progress", _PROGRESS)
            .join(self.progress(), version_key, "left_anti")
            .select(*version_key)
        )
        return saved.join(
            broadcast_if_small(superseded, row_weight=4), version_key, "left_anti"
        ).drop("batch")

    def progress(self) -> DataFrame:
        """Return the latest progress record per fetch: its ``batch``, last response ID and ``finished`` flag."""
        return last_per_key(
            self._read("progress", _PROGRESS), paging.FETCH_KEY, ["batch"]
        )

    def _save(
        self, batch_id: int, batch: DataFrame, responses: DataFrame, page_cap: int
    ) -> None:
        key = list(paging.FETCH_KEY)
        batch_col = F.lit(batch_id).alias("batch")
        id_range = batch.agg(F.min("first_id"), F.max("last_id")).first()
        batch_responses = responses.filter(F.col("response_id").between(*id_range))
        pages = checkpoint(
            paging.get_page_status(batch_responses, page_cap, only=batch.select(*key))
        )
        readings = paging.entries_read(batch_responses, pages).select(
            batch_col, "extract_id", "ingest_seq", *READING_COLUMNS
        )
        readings.write.mode("overwrite").parquet(self._path("readings", batch_id))

        state_cols = F.col("last_id").alias("saved_up_to"), F.col(
            "resume_page"
        ).isNull().alias("finished")
        progress = batch.join(paging.get_stop_reasons(pages, page_cap), key).select(
            batch_col, *key, *state_cols
        )
        progress.write.mode("overwrite").parquet(self._path("progress", batch_id))

    def _saved_batches(self) -> list[int]:
        return list(
            takewhile(
                lambda n: path_exists(
                    self._spark, f"{self._path('progress', n)}/_SUCCESS"
                ),
                count(),
            )
        )

    def _read(self, part: str, schema: str) -> DataFrame:
        df = self._spark.read.schema(schema).parquet(
            *(self._path(part, n) for n in self._saved_batches())
        )
        return df.fillna({"batch": -1})

    def _path(self, part: str, batch: int) -> str:
        return f"{self._folder}/{part}/batch-{batch:06d}"


def _summarise_fetches(pages: DataFrame, page_cap: int) -> tuple[int, dict[str, int]]:
    """Return the number of entries read and the fetch counts by stop reason. Log a warning for incomplete fetches."""
    reason_totals = (
        paging.get_stop_reasons(pages, page_cap)
        .groupBy("stop_reason")
        .agg(F.count("*"), F.sum("rows_read"))
        .collect()
    )
    fetch_counts = {reason: n_fetches for reason, n_fetches, _ in reason_totals}
    if incomplete := {
        reason: n for reason, n in fetch_counts.items() if reason != paging.COMPLETE
    }:
        log.warning("fetches cut short, by reason: %s", incomplete)
    return sum(n_entries for *_, n_entries in reason_totals), fetch_counts
