"""Read a directory as a stream and process each micro-batch with an idempotent handler."""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtally.balance import get_cluster_parallelism
from airtally.scratch import Scratch
from airtally.session import overridden

# Takes a micro-batch, its label and a scratch directory. On restart, the last batch is retried with the same label.
BatchHandler = Callable[[DataFrame, str, Scratch], None]

# Use RocksDB because state may exceed memory, and changelog checkpointing so a batch uploads only its changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Each state partition writes files in every batch, so use few partitions for small inputs.
_MIN_ROWS_PER_STATE_PARTITION = 100_000


@dataclass(frozen=True)
class FileStreamSource:
    """An input directory and the checkpoint that tracks one stream's progress through it.

    Without a ``poll_interval`` such as ``"5 minutes"``, the stream processes the files available at startup
    and then stops. For a stateful stream, ``state_partitions`` is fixed on the first start and defaults to the
    session's shuffle partitions. Always keep or delete a checkpoint together with its stream's tables.
    """

    folder: str
    checkpoint: str
    poll_interval: str | None = None
    max_files_per_batch: int | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the input directory as a streaming DataFrame with an explicit schema."""
        # By default Spark ignores files over a week older than the newest, which can include files moved here.
        reader = spark.readStream.schema(schema).options(
            recursiveFileLookup="true", maxFileAge="36500d"
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.folder)

    def start(
        self, stream_df: DataFrame, step: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a streaming query that applies ``step`` to each micro-batch of ``stream_df``."""
        spark = stream_df.sparkSession
        # The query ID is stable for the life of the checkpoint, but is only available after the query starts.
        query_id: Future[str] = Future()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(spark) as scratch:
                step(batch_df, f"stream-{query_id.result()}-{batch_id:06d}", scratch)

        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        # The query copies the session config at startup, so a temporary override is enough.
        with overridden(spark, _STATE_SETTINGS | shuffle_conf):
            query = writer.start(checkpointLocation=self.checkpoint)
        query_id.set_result(query.id)
        return query


def replay(
    df: DataFrame,
    arrival_order: Column,
    work_dir: str,
    start_query: Callable[[FileStreamSource], StreamingQuery],
    num_slices: int = 3,
) -> None:
    """Replay a static table through a stream in ``num_slices`` slices of ascending numeric ``arrival_order``.

    This rebuilds a stream's tables from history. Each slice is written under ``work_dir``, which must be new,
    while the stream processes the previous one. The query therefore stops with input pending and is restarted
    from its checkpoint, as a scheduled stream would be.
    """
    quantiles = [i / num_slices for i in range(1, num_slices + 1)]
    n_rows, upper_bounds = df.agg(
        F.count("*"), F.percentile_approx(arrival_order, quantiles, 100)
    ).first()
    slice_index = sum(
        ((arrival_order > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
        F.lit(0),
    )
    state_partitions = min(
        math.ceil(n_rows / _MIN_ROWS_PER_STATE_PARTITION),
        get_cluster_parallelism(df.sparkSession),
    )
    source = FileStreamSource(
        f"{work_dir}/inbox",
        f"{work_dir}/checkpoint",
        state_partitions=state_partitions or 1,
    )

    def write_slice(index: int) -> None:
        df.filter(slice_index == index).write.parquet(f"{source.folder}/slice-{index}")

    write_slice(0)
    for next_index in range(1, num_slices + 1):
        query = start_query(source)
        try:
            if next_index < num_slices:
                # Once the query reports data it has listed its input, so newer files wait for the next restart.
                while query.isActive and not query.status["isDataAvailable"]:
                    time.sleep(0.02)
                write_slice(next_index)
            query.awaitTermination()
        finally:
            query.stop()
