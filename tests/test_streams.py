"""Streams equal their batch twins across several micro-batches and restarts from checkpoints.

Each test splits a table of the odd-rows copy into several files (one per Kafka partition, in
order) so that a file stream with one file per trigger sees several batches.
"""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from oracle import assert_same, spark_rows
from orderflow.plans import stream_jobs_sql
from orderflow.sources.schemas import ORDER_EVENTS, TOPIC_MESSAGES
from orderflow.sources.tables import read_table
from orderflow.streaming import commerce as SC
from orderflow.streaming import event_log as SE
from orderflow.streaming import revenue as SR


def split_by_partition(spark, root, name, out, parts=None):
    """Write one file per Kafka partition value into ``out``; returns the values in order."""
    df = read_table(spark, root, name)
    values = parts or sorted(r[0] for r in df.select("kafka_partition").distinct().collect())
    for v in values:
        df.filter(F.col("kafka_partition") == v).coalesce(1).write.mode("append").parquet(out)
    return values


def stream_of(spark, path, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_event_log_restart_neither_loses_nor_doubles(spark, odd, tmp_path):
    src = str(tmp_path / "events")
    parts = split_by_partition(spark, odd, "order_events", src)
    table, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    SE.append_event_log(spark, stream_of(spark, src, ORDER_EVENTS), table, ckpt)
    again = SE.append_event_log(spark, stream_of(spark, src, ORDER_EVENTS), table, ckpt)
    expected = read_table(spark, odd, "order_events")
    assert again.count() == expected.count() and len(parts) > 1
    assert_same(again, odd, stream_jobs_sql.APPEND_ORDER_EVENTS_SQL)


def test_running_revenue_survives_restart(spark, odd, tmp_path):
    src = str(tmp_path / "msgs")
    values = sorted(r[0] for r in read_table(spark, odd, "topic_messages").select("kafka_partition").distinct().collect())
    split_by_partition(spark, odd, "topic_messages", src, values[:1])
    table, ckpt = str(tmp_path / "rev"), str(tmp_path / "ckpt")
    SR.run_running_revenue(spark, stream_of(spark, src, TOPIC_MESSAGES), table, ckpt)
    split_by_partition(spark, odd, "topic_messages", src, values[1:])
    out = SR.run_running_revenue(spark, stream_of(spark, src, TOPIC_MESSAGES), table, ckpt)
    assert_same(out.select("kafka_partition", "kafka_offset", "customer_id", "total_revenue"), odd,
                stream_jobs_sql.RUNNING_REVENUE_STREAM_SQL)


def test_commerce_ingest_over_batches_equals_batch_landing(spark, odd, tmp_path):
    src = str(tmp_path / "msgs")
    split_by_partition(spark, odd, "topic_messages", src)
    run = str(tmp_path / "run")
    summary = SC.run_commerce_ingest(spark, stream_of(spark, src, TOPIC_MESSAGES),
                                     read_table(spark, odd, "topic_messages"), run)
    assert_same(summary, odd, stream_jobs_sql.COMMERCE_INGEST_STREAM_SQL)
    from orderflow.operators import messages as M
    sample = read_table(spark, odd, "topic_messages")
    landed = SC.landed_table(spark, run, "shop_payments", sample)
    assert _sorted(spark_rows(landed)) == _sorted(spark_rows(M.land_payments(sample)))


def test_running_revenue_is_summed_over_slices_and_batches(spark):
    # made-up amounts: one customer holds most of the messages
    rows = [(p, o, "hot" if o % 5 else f"c{o % 3}", f"{(o * 7 + p) % 90 - 20}.25") for p in range(2) for o in range(60)]
    amounts = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, customer_id string, amount string")
    amounts = amounts.withColumn("amount", F.col("amount").cast("decimal(28,2)")).repartition(5)
    totals = spark.createDataFrame([("hot", 1000)], "customer_id string, total int")
    got = {(r[0], r[1]): r[3] for r in SR.running_revenue(amounts, totals, slice_offsets=7).collect()}
    want, seen = {}, {"hot": 1000}
    for p, o, c, a in rows:
        seen[c] = seen.get(c, 0) + Decimal(a)
        want[p, o] = seen[c]
    assert got == want


def test_very_large_order_totals_stop_no_job(spark, tmp_path):
    from orderflow.operators.messages import order_totals_from_messages
    # made-up order messages, one with a total and a price of twenty digits
    body = '{"orderId":"o%d","customerId":"c","orderDate":"2026-03-01T00:00:00Z","totalAmount":%s,"items":[{"price":%s,"quantity":3}]}'
    rows = [("orders", 0, i, dt.datetime(2026, 3, 1), "c", body % (i, x, x)) for i, x in enumerate(["5.5", "9" * 20, "9" * 30, "1"])]
    path = str(tmp_path / "msgs")
    spark.createDataFrame(rows, TOPIC_MESSAGES).coalesce(1).write.parquet(path)
    out = SR.run_running_revenue(spark, stream_of(spark, path, TOPIC_MESSAGES), str(tmp_path / "rev"), str(tmp_path / "ckpt"))
    assert [(r.kafka_offset, r.total_revenue) for r in out.orderBy("kafka_offset").collect()] == [(0, Decimal("5.5")), (1, None), (3, None)]
    totals = order_totals_from_messages(spark.read.parquet(path)).orderBy("kafka_offset").collect()
    assert len(totals) == 4 and totals[0].items_total == Decimal("16.5") and totals[1].stated_total is None


def test_shop_streams_that_start_over_lose_and_double_nothing(spark, odd, tmp_path):
    sample = read_table(spark, odd, "topic_messages")
    src, run = str(tmp_path / "msgs"), tmp_path / "run"
    split_by_partition(spark, odd, "topic_messages", src)
    first = spark_rows(SC.run_commerce_ingest(spark, stream_of(spark, src, TOPIC_MESSAGES), sample, str(run)))
    (run / "checkpoints").rename(run / "old-checkpoints")
    batches = spark.read.parquet(str(run / "logs" / "shop_orders")).select("batch_id").distinct().count()
    again = spark_rows(SC.run_commerce_ingest(spark, stream_of(spark, src, TOPIC_MESSAGES), sample, str(run)))
    assert _sorted(first) == _sorted(again)
    assert spark.read.parquet(str(run / "logs" / "shop_orders")).select("batch_id").distinct().count() == 2 * batches


def test_messages_written_as_envelope_files(spark, odd, tmp_path):
    from orderflow.plans import commerce
    from orderflow.sources.topics import write_messages
    msgs = commerce.encode_revenue_messages(spark, odd)
    out = str(tmp_path / "topic")
    write_messages(msgs, "customer_revenue", out)
    back = spark.read.parquet(out)
    assert back.count() == msgs.count() and back.select("topic").distinct().collect()[0][0] == "customer_revenue"
