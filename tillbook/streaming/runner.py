"""Shared helpers for streaming jobs: micro-batch load IDs, checkpoints and triggers.

Spark replays an uncommitted micro-batch with the same rows and batch ID. Each job writes batches
idempotently under a load ID derived from the batch ID, which gives exactly-once output. No job
uses a watermark, because late data must never be dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.storage.scratch import scratch_scope


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval``, such as '5 minutes', the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    config: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch(batch, load_id)`` for every micro-batch. Replays reuse the load ID."""

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The query ID is tied to the checkpoint, so a fresh stream cannot overwrite earlier loads.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            write_batch(batch, f"{query_id}-{batch_id:08d}")

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", config.checkpoint)
        .trigger(**trigger)
        .foreachBatch(run_batch)
        .start()
    )


def start_combined_stream(
    orders: DataFrame,
    refunds: DataFrame,
    write_batch: Callable[[DataFrame, DataFrame, str], object],
    config: Schedule,
) -> StreamingQuery:
    """Run two streams under one checkpoint, calling ``write_batch(orders, refunds, load_id)``."""
    combined = orders.select(F.struct("*").alias("copy")).unionByName(
        refunds.select(F.struct("*").alias("refund")), allowMissingColumns=True
    )

    def split_and_write_batch(batch: DataFrame, load_id: str) -> None:
        source_batches = (
            batch.dropna(subset=name).select(f"{name}.*") for name in ("copy", "refund")
        )
        write_batch(*source_batches, load_id)

    return start(combined, split_and_write_batch, config)
