"""Read and write readings staged as Parquet before they are pushed to the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import schemas
from airtally.balance import broadcast_if_small
from airtally.functions.names import extract_name


def read_staged(
    spark: SparkSession, path: str, schema: str = schemas.STAGED_HOURLY
) -> DataFrame:
    """Recursively read all staging files under ``path`` with an explicit schema."""
    return fill_missing_ingest_seq(
        spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    )


def fill_missing_ingest_seq(staged_df: DataFrame) -> DataFrame:
    """Default a missing ``ingest_seq`` to 0 so those rows sort first. Downstream analysis requires a value."""
    return staged_df.fillna({"ingest_seq": 0})


def stage_by_name(staged_df: DataFrame, requests_df: DataFrame, path: str) -> None:
    """Write each requested extract to a partition named after its prefix, region and dates.

    An extract overwrites its own partition and leaves the others untouched. If several extracts share
    a name, only the most recently requested is written, since it would overwrite the rest.
    """
    name_col = extract_name(
        F.col("name_prefix"), F.col("region_code"), F.col("date_from"), F.col("date_to")
    )
    latest_extracts_df = (
        requests_df.join(
            staged_df.select("extract_id").distinct(), "extract_id", "left_semi"
        )
        .groupBy(name_col.alias("extract_name"))
        .agg(
            F.max_by("extract_id", F.struct("requested_at", "extract_id")).alias(
                "extract_id"
            )
        )
    )
    named_df = staged_df.join(
        broadcast_if_small(latest_extracts_df, row_weight=4), "extract_id"
    )
    writer = named_df.hint("rebalance", "extract_name").write.partitionBy(
        "extract_name"
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def read_staged_by_name(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``stage_by_name``. Filtering on ``extract_name`` prunes partitions."""
    return spark.read.schema(f"{schemas.STAGED_HOURLY}, extract_name string").parquet(
        path
    )
