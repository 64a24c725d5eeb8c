"""Streaming ingestion: from raw API responses to staging files, and from staging files to the readings table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtally import schemas
from airtally.operators.paging import PAGE_KEY, filter_hourly_responses, parse_readings
from airtally.plans import layouts
from airtally.plans.ledger import Clock, Ledger, utc_now
from airtally.plans.push import append_new_readings
from airtally.scratch import Scratch, path_exists
from airtally.sources.responses import parse_bodies
from airtally.sources.staging import fill_missing_ingest_seq
from airtally.sources.tables import Layout, Table
from airtally.streaming.feed import FileStreamSource

INGESTED_PAGES = Layout(
    "extract_id string, sensor_id bigint, page int, response_id bigint, loaded_by string",
    ("sensor_id", "extract_id", "page"),
    (layouts.EXTRACT_PARTITION,),
    "sensor_id",
)
REJECTED_PAGES = replace(
    layouts.REJECTED_RESPONSES, splits=(layouts.EXTRACT_PARTITION,)
)


def ingest_staged(
    spark: SparkSession,
    feed: FileStreamSource,
    table: str,
    ledger_table: str,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Append new readings from incoming staging files to ``table``, recording each batch as a run in the ledger.

    Rows are deduplicated against the table itself, so none is inserted twice or dropped for arriving late.
    """
    readings_table = Table(spark, table, layouts.READINGS).ensure()
    ledger = Ledger(spark, ledger_table, clock)

    def process_batch(batch_df: DataFrame, batch_label: str, _: Scratch) -> None:
        with ledger.track("ingest_staged", notes=batch_label) as run:
            write_scope, _ = append_new_readings(
                batch_df.withColumn("loaded_by", F.lit(batch_label)), readings_table
            )
            # Read back by label so that a retried batch also counts the rows appended by its first attempt.
            run.record(
                readings_table.read(write_scope.partitions).filter(
                    F.col("loaded_by") == batch_label
                )
            )

    return feed.start(
        fill_missing_ingest_seq(feed.read(spark, schemas.STAGED_HOURLY)), process_batch
    )


def flatten_pages(
    spark: SparkSession,
    feed: FileStreamSource,
    staging_folder: str,
    pages_table: str,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Stage the readings from incoming hourly responses, deduplicating retried pages.

    ``pages_table`` records the response used for each page, and invalid responses go to its rejects table.
    Each batch is staged in its own directory, in the format the push job reads.
    """
    ingested_table = Table(spark, pages_table, INGESTED_PAGES).ensure()
    rejects_table = Table(
        spark, layouts.rejects_table_name(pages_table), REJECTED_PAGES
    ).ensure()
    is_invalid = F.col("problem").isNotNull()

    def process_batch(batch_df: DataFrame, batch_label: str, scratch: Scratch) -> None:
        output_path = f"{staging_folder}/{batch_label}"
        if path_exists(spark, f"{output_path}/_SUCCESS"):
            return
        parsed_df = parse_bodies(batch_df).drop("results")
        responses_df = scratch.snapshot(
            parsed_df.withColumn("body", F.when(is_invalid, F.col("body")))
        )
        rejected_df = responses_df.filter(is_invalid)
        rejects_table.append_new(
            rejected_df, rejects_table.read(rejects_table.partitions_of(rejected_df))
        )

        pages_df = (
            responses_df.filter(~is_invalid)
            .groupBy(*PAGE_KEY)
            .agg(F.min("response_id").alias("response_id"))
        )
        existing_df = ingested_table.footprint(pages_df).near
        prior_pages_df = existing_df.filter(F.col("loaded_by") != batch_label)
        new_pages_df = scratch.snapshot(
            pages_df.join(prior_pages_df, list(PAGE_KEY), "left_anti").withColumn(
                "loaded_by", F.lit(batch_label)
            )
        )
        ingested_table.append_new(
            new_pages_df, existing_df.filter(F.col("loaded_by") == batch_label)
        )
        parse_readings(batch_df, new_pages_df).withColumn(
            "staged_at", F.lit(clock())
        ).write.mode("overwrite").parquet(output_path)

    return feed.start(
        filter_hourly_responses(feed.read(spark, schemas.API_PAGES)), process_batch
    )
