"""Append-only order event log fed by a stream.

The log is keyless: every record is kept, repeats included, and nothing is dropped as late
(no watermark). The file sink with a checkpoint commits each micro-batch exactly once, so a
stop and restart from the checkpoint neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators.fulfilment import with_event_ts
from orderflow.streaming.common import run_available


def start_event_log(events: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None):
    """Start the streaming append of ``events`` (with the derived ``event_ts``) into the log."""
    writer = (with_event_ts(events).writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def append_event_log(spark: SparkSession, events: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Append everything available now and return the log table."""
    run_available(start_event_log(events, table_path, checkpoint))
    return spark.read.parquet(table_path)
