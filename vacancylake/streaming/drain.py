"""Run a streaming query over all available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def process_available_batches(
    stream: DataFrame,
    checkpoint_dir: str,
    batch_handler: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Process all input since the checkpoint, calling ``batch_handler`` with each micro-batch and its ID, then stop.

    An interrupted batch is replayed on the next run with the same batch ID, so
    ``batch_handler`` must be idempotent.
    """
    (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .foreachBatch(batch_handler)
        .start()
        .awaitTermination()
    )
