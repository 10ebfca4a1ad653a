"""Streaming upsert of a change topic into its stored current table.

Every micro-batch is landed with ``land_into_table`` as a snapshot of its own. A batch that is run again
after a failure starts from the snapshot before it, so the table after a restart is the same as without
one, and a stream that starts over with a new checkpoint goes on from the newest snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderflow.operators.landing import land_into_table
from orderflow.operators.snapshots import Store
from orderflow.streaming.common import first_number


def start_landing(changes: DataFrame, store: Store, name: str, keys: Sequence[str], required: Sequence[str],
                  order: Sequence[str], checkpoint: str, available_now: bool = True, every: str = "1 minute"):
    """Start upserting each micro-batch of a change stream into the stored current table ``name``."""
    first = first_number(store.spark, checkpoint, store.version)

    def land(batch: DataFrame, batch_id: int) -> None:
        land_into_table(store, name, batch, keys, required, order, version=first + batch_id)

    writer = changes.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
