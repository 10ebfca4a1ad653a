"""Laws the jobs promise: replays and row order change nothing, rollups sum to summaries, and
the skew-splitting operators equal their one-partition brute-force versions."""
from pyspark.sql import functions as F

from oracle import spark_rows
from orderflow.operators import landing as L
from orderflow.operators import messages as M
from orderflow.operators.fulfilment import milestone_times, with_event_ts
from orderflow.plans import fulfilment as P
from orderflow.plans.model import FulfilmentModel
from orderflow.sources.tables import Tables


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _same(a, b):
    assert sorted(spark_rows(a), key=_key) == sorted(spark_rows(b), key=_key)


def test_landing_twice_changes_nothing(spark, odd):
    raw = Tables(spark, odd).order_headers
    once = L.land_order_headers(raw)[0]
    twice = L.upsert_latest(once, raw, L.HEADER_KEYS, L.CHANGE_ORDER)
    _same(once, twice)


def test_landing_ignores_batch_boundaries(spark, odd):
    raw = Tables(spark, odd).order_lines
    first, rest = raw.filter(F.col("kafka_partition") == 0), raw.filter(F.col("kafka_partition") != 0)
    staged = L.upsert_latest(L.land_order_lines(first)[0], rest, L.LINE_KEYS, L.CHANGE_ORDER)
    _same(staged, L.land_order_lines(raw)[0])


def test_event_order_and_repeats_do_not_change_milestones(spark, odd):
    ev = with_event_ts(Tables(spark, odd).order_events)
    shuffled = ev.unionByName(ev).orderBy(F.rand(7))
    _same(milestone_times(ev), milestone_times(shuffled))


def test_rollup_sums_to_summary(spark, sf0001):
    rollup = P.breach_rollup(spark, sf0001)
    summed = rollup.groupBy("stage", "order_type", "sla_status").agg(F.sum("order_count").cast("bigint").alias("n"))
    _same(summed, P.breach_summary(spark, sf0001))


def test_pick_rollup_counts_every_evaluated_order(spark, sf0001):
    total = P.pick_status_rollup(spark, sf0001).agg(F.sum("order_count")).first()[0]
    assert total == FulfilmentModel(spark, sf0001).evaluation.count()


def test_message_partials_merge_across_batches(spark, odd):
    msgs = Tables(spark, odd).topic_messages
    a, b = msgs.filter(F.col("kafka_offset") % 2 == 0), msgs.filter(F.col("kafka_offset") % 2 == 1)
    for partials, merge in [(M.customer_partials, M.merge_customer_partials),
                            (M.order_partials, M.merge_order_partials),
                            (M.item_partials, M.merge_item_partials),
                            (M.payment_partials, M.merge_payment_partials)]:
        _same(merge(partials(a).unionByName(partials(b))), merge(partials(msgs)))


def _partitions_of(df, col, value):
    rows = df.filter(F.col(col) == value).select(F.spark_partition_id().alias("p")).distinct().collect()
    return len(rows)
