"""Streams over landing folders and exactly-once batch writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    *,
    name_glob: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream (oldest files first).

    ``name_glob`` restricts the files (for example one table of a folder holding
    several); ``max_files_per_batch`` bounds the size of each micro-batch.
    """
    r = spark.readStream.schema(schema).option("latestFirst", "false")
    if name_glob:
        r = r.option("pathGlobFilter", name_glob)
    if max_files_per_batch:
        r = r.option("maxFilesPerTrigger", str(max_files_per_batch))
    return r.parquet(folder)


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    output_mode: str = "append",
    available_now: bool = True,
) -> None:
    """Process everything available through ``handle(batch_df, batch_id)`` and stop.

    The checkpoint records which input files each batch read; a batch is retried
    with the same id after a failure, so ``handle`` must be idempotent per batch id.
    """
    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).outputMode(output_mode)
    q = (w.trigger(availableNow=True) if available_now else w).start()
    q.awaitTermination()


def batch_folder(base: str, batch_id: int) -> str:
    """Output folder of one micro-batch: rewriting it on a retry replaces, never appends."""
    return f"{base.rstrip('/')}/batch_id={batch_id}"
