"""Streaming ingest of the metrics topic: decoded samples are appended to the metrics table and
messages without a usable time to a dead-letter table, each micro-batch into its own
``batch_id`` partition so that a re-run batch replaces only its own rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderflow.operators.messages import decode_metrics
from orderflow.streaming.common import first_number, newest_batch, write_batch


def start_metrics_ingest(messages: DataFrame, metrics_path: str, dead_letter_path: str, checkpoint: str,
                         available_now: bool = True, every: str = "1 minute"):
    """Start appending decoded metric samples and dead letters for each micro-batch."""
    spark = messages.sparkSession
    first = first_number(spark, checkpoint, lambda: newest_batch(spark, metrics_path, dead_letter_path))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        samples, dead = decode_metrics(batch)
        write_batch(samples, metrics_path, first + batch_id)
        write_batch(dead, dead_letter_path, first + batch_id)

    writer = messages.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
