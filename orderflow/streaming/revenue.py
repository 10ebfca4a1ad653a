"""Running revenue per customer over the order message stream.

Every message emits its customer's new total. Within a micro-batch that is a prefix sum: messages are
summed inside slices of their position in the topic, and each slice starts from the sum of the slices
before it and from the total that earlier batches left. A customer with a third of all orders is thus
spread over as many tasks as the batch has slices.

The totals between batches are a bucketed table kept with the checkpoint. Each batch reads and writes
only the buckets of its own customers, and one that is run again starts from the totals before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.operators.messages import NUMERIC_TEXT, decodable_orders, field
from orderflow.operators.snapshots import BUCKETS, Store
from orderflow.streaming.common import first_number, newest_batch, run_available, write_batch_once

#: Offsets of a partition whose messages of one customer are summed in one task.
SLICE_OFFSETS = 10_000
TOTALS = "customer_totals"


def order_amounts(messages: DataFrame) -> DataFrame:
    """Decodable order messages with a customer and a numeric total, rounded to cents.

    Totals of 26 digits and more before the point are no amounts, and their messages are left out.
    """
    m = decodable_orders(messages)
    amount = field("totalAmount")
    exact = F.round(amount.try_cast("decimal(38,10)"), 2).try_cast("decimal(28,2)")
    return (m.select("kafka_partition", "kafka_offset", field("customerId").alias("customer_id"),
                     F.when(amount.rlike(NUMERIC_TEXT), exact).alias("amount"))
            .filter(F.col("customer_id").isNotNull() & F.col("amount").isNotNull()))


def running_revenue(amounts: DataFrame, totals: DataFrame | None = None, slice_offsets: int = SLICE_OFFSETS) -> DataFrame:
    """Per message the total of its customer's messages up to and including it, by partition and offset.

    ``totals`` (``customer_id``, ``total``) is what the customers had before. A total that does not fit
    ``decimal(20,2)`` is null.
    """
    slices = ["customer_id", "kafka_partition", "slice"]
    sliced = amounts.withColumn("slice", F.floor(F.col("kafka_offset") / slice_offsets))
    inside = Window.partitionBy(*slices).orderBy("kafka_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("customer_id").orderBy("kafka_partition", "slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy(*slices).agg(F.sum("amount").alias("sum")).withColumn("start", F.coalesce(F.sum("sum").over(earlier), F.lit(0)))
    if totals is not None:
        starts = starts.join(totals, "customer_id", "left").withColumn("start", F.col("start") + F.coalesce("total", F.lit(0)))
    return (sliced.withColumn("run", F.sum("amount").over(inside)).join(starts.select(*slices, "start"), slices)
            .select("kafka_partition", "kafka_offset", "customer_id", (F.col("start") + F.col("run")).try_cast("decimal(20,2)").alias("total_revenue")))


def _add(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.unionByName(new).groupBy("customer_id").agg(F.sum("total").cast("decimal(38,2)").alias("total"))


def start_running_revenue(messages: DataFrame, table_path: str, checkpoint: str, buckets: int = BUCKETS):
    """Run the running-revenue stream into a topic-shaped table (key, JSON value, fields).

    ``buckets`` divides the customers' stored totals; with more of them a small batch rewrites less.
    """
    spark = messages.sparkSession
    first = first_number(spark, checkpoint, lambda: newest_batch(spark, table_path))
    store = Store(spark, os.path.join(checkpoint, "totals"), buckets)

    def emit(batch: DataFrame, batch_id: int) -> None:
        change = store.change(batch_id)
        amounts = order_amounts(batch)
        value = F.to_json(F.struct(F.col("customer_id").alias("customerId"), F.col("total_revenue").alias("totalRevenue")))
        emitted = running_revenue(amounts, change.read(TOTALS)).select("*", F.col("customer_id").alias("msg_key"), value.alias("msg_value"))
        write_batch_once(emitted, table_path, first + batch_id)
        sums = amounts.groupBy("customer_id").agg(F.sum("amount").cast("decimal(38,2)").alias("total"))
        change.upsert(TOTALS, sums, ["customer_id"], _add)
        change.publish()

    return messages.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_revenue_history(emitted_stream: DataFrame, table_path: str, checkpoint: str):
    """Append each emitted total to the revenue history, stamped with the batch's processing time."""
    history = emitted_stream.select("kafka_partition", "kafka_offset", "customer_id", "total_revenue",
                                    F.current_timestamp().alias("time"))
    return (history.writeStream.format("parquet").outputMode("append").option("path", table_path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_running_revenue(spark: SparkSession, messages: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Run the running-revenue stream over everything available and return its output table."""
    run_available(start_running_revenue(messages, table_path, checkpoint))
    return spark.read.parquet(table_path)
