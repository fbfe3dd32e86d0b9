"""Running a streaming query into a checkpointed parquet sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_to_parquet(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                   processing_time: str | None = None, output_mode: str = "append"):
    """Starts ``df`` into a parquet folder with a checkpoint.

    With ``available_now`` the query processes everything present and stops;
    otherwise it runs every ``processing_time``.  The file sink and the
    checkpoint together give exactly-once output across restarts.
    """
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "5 seconds")
    query = writer.start(sink)
    if available_now:
        query.awaitTermination()
    return query


def run_batches(df: DataFrame, save: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append") -> None:
    """Hands everything present to ``save`` batch by batch, with the batch's number, and stops.

    After a failure ``save`` can get the last batch again, under the same number.
    """
    writer = df.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer.trigger(availableNow=True).start().awaitTermination()
