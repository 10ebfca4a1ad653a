"""Stream landing of the shop topics: three independent streaming queries, one per topic.

Each micro-batch is decoded, its undecodable messages go to the dead-letter log, and its
per-key partials (earliest row, latest updatable columns, by message position) go to the
table's batch log. The landed table is the log folded with the same min/max merge used by the
batch landing, so the final tables equal a batch landing of all messages whatever the batch
boundaries, and a retried batch only replaces its own partition.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import messages as M
from orderflow.streaming.common import first_number, newest_batch, read_log, run_available, write_batch

TOPIC_TABLES = {
    "customers": [("shop_customers", M.customer_partials, M.merge_customer_partials)],
    "orders": [("shop_orders", M.order_partials, M.merge_order_partials),
               ("shop_order_items", M.item_partials, M.merge_item_partials)],
    "payments": [("shop_payments", M.payment_partials, M.merge_payment_partials)],
}


def _sink(spark: SparkSession, root: str, topic: str, checkpoint: str):
    dead_letter_log = os.path.join(root, "dead_letters", topic)
    logs = {table: os.path.join(root, "logs", table) for table, _, _ in TOPIC_TABLES[topic]}
    first = first_number(spark, checkpoint, lambda: newest_batch(spark, dead_letter_log, *logs.values()))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(M.split_dead_letters(batch)[1], dead_letter_log, first + batch_id)
        for table, partials, _ in TOPIC_TABLES[topic]:
            write_batch(partials(batch), logs[table], first + batch_id)
    return handle


def start_commerce_ingest(messages: DataFrame, root: str) -> list:
    """Start one streaming query per shop topic, each with its own checkpoint under ``root``."""
    queries = []
    for topic in TOPIC_TABLES:
        checkpoint = os.path.join(root, "checkpoints", topic)
        q = (messages.filter(F.col("topic") == topic).writeStream
             .foreachBatch(_sink(messages.sparkSession, root, topic, checkpoint))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        queries.append(q)
    return queries


def landed_table(spark: SparkSession, root: str, table: str, sample: DataFrame) -> DataFrame:
    """The current landed table: the batch log folded with the table's merge."""
    for topic, tables in TOPIC_TABLES.items():
        for name, partials, merge in tables:
            if name == table:
                schema = partials(sample.limit(0)).schema
                return merge(read_log(spark, os.path.join(root, "logs", name), schema).drop("batch_id"))
    raise KeyError(table)


def dead_letters(spark: SparkSession, root: str, topic: str, sample: DataFrame) -> DataFrame:
    """Dead-letter messages of one topic written by the stream so far, each once however often it was read."""
    schema = M.split_dead_letters(sample.limit(0))[1].schema
    return read_log(spark, os.path.join(root, "dead_letters", topic), schema).drop("batch_id").distinct()


def run_commerce_ingest(spark: SparkSession, messages: DataFrame, static_sample: DataFrame, root: str) -> DataFrame:
    """Run all three streams to the end; one row per landed table with its row count and the
    number of skipped (dead-letter) messages of its topic."""
    for q in start_commerce_ingest(messages, root):
        run_available(q)
    out = None
    for topic, tables in TOPIC_TABLES.items():
        skipped = dead_letters(spark, root, topic, static_sample).agg(F.count(F.lit(1)))
        for name, _, _ in tables:
            counts = landed_table(spark, root, name, static_sample).agg(F.count(F.lit(1)).alias("row_count"))
            n_skipped = F.lit(0) if name == "shop_order_items" else skipped.scalar()
            part = counts.select(F.lit(name).alias("table_name"), "row_count",
                                 n_skipped.cast("bigint").alias("skipped"))
            out = part if out is None else out.unionByName(part)
    return out
