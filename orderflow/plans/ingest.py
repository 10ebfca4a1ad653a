"""Ingestion jobs: raw topic messages into shop tables and metrics, dead letters, stage
history reports. Each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import messages as M
from orderflow.operators import metrics as MT
from orderflow.operators import stage_history as SH
from orderflow.session import use_job_conf
from orderflow.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    use_job_conf(spark)
    return Tables(spark, root)


def dead_letter_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot be decoded, with their envelope and the first failing reason."""
    return M.split_dead_letters(_t(spark, root).topic_messages)[1]


def land_shop_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer table from customer messages: the first message sets the row, the latest name and email win."""
    return M.land_customers(_t(spark, root).topic_messages)


def land_shop_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order headers from order messages keyed by (order, time): first customer and total, latest status."""
    return M.land_orders(_t(spark, root).topic_messages)


def explode_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines from the items of each order's first message, keyed by position."""
    return M.explode_order_items(_t(spark, root).topic_messages)


def land_shop_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments from payment messages keyed by (payment, time): first message's row, latest status."""
    return M.land_payments(_t(spark, root).topic_messages)


def order_totals_from_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each order message's total recomputed from its items next to its stated total."""
    return M.order_totals_from_messages(_t(spark, root).topic_messages)


def ingest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metric samples decoded from the metrics topic (bad times are dead letters)."""
    return M.decode_metrics(_t(spark, root).topic_messages)[0]


def counter_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per-second increase of each counter series per one-minute window, drops counted as resets."""
    return MT.counter_rate(ingest_metrics(spark, root))


def gauge_average(spark: SparkSession, root: str, metric: str = "queue_depth") -> DataFrame:
    """Mean of one gauge metric across series at each sample time."""
    return MT.gauge_average(ingest_metrics(spark, root), metric)


def insert_new_metric_samples(spark: SparkSession, root: str) -> DataFrame:
    """Metric samples inserted into an empty metrics table, one per (time, metric, region, instance)."""
    samples = ingest_metrics(spark, root)
    empty = samples.limit(0).select("time", "metric", "region", "instance", "value")
    return MT.insert_new_samples(empty, samples)


# stage history ---------------------------------------------------------------------------
def grade_stage_history(spark: SparkSession, root: str) -> DataFrame:
    """Every stage-history row graded Delayed, Moving Slow or SLA Met, with minutes remaining."""
    return SH.grade_stage_history(_t(spark, root).stage_history)


def sla_stage_events(spark: SparkSession, root: str) -> DataFrame:
    """One breach event at the end of each completed stage."""
    return SH.sla_stage_events(_t(spark, root).stage_history)


def stage_status_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Graded stage rows per 5-minute bucket of entry time, order type, stage and grade."""
    return SH.stage_status_rollup(grade_stage_history(spark, root))


def stage_status_trend(spark: SparkSession, root: str, stage: str = "picked", order_types=None,
                       start=None, end=None) -> DataFrame:
    """One stage's counts per bucket and grade over chosen order types and a half-open range."""
    return SH.stage_status_trend(stage_status_rollup(spark, root), stage, order_types, start, end)


def stage_count_trend(spark: SparkSession, root: str, stage: str = "picked", grade: str = "Delayed",
                      order_types=None, start=None, end=None) -> DataFrame:
    """One stage's count of one grade per bucket over chosen order types and a half-open range."""
    return SH.stage_count_trend(stage_status_rollup(spark, root), stage, grade, order_types, start, end)


def stage_summary_and_details(spark: SparkSession, root: str, stage: str = "picked", order_types=None,
                              start=None, end=None) -> DataFrame:
    """A stage's counts per type and grade above its graded detail rows, most severe first."""
    return SH.stage_summary_and_details(grade_stage_history(spark, root), stage, order_types, start, end)


def stage_drilldown(spark: SparkSession, root: str, stage: str = "picked", grade: str = "Delayed",
                    order_types=None, start=None, end=None) -> DataFrame:
    """The newest graded rows (500 by default) of one stage and grade."""
    return SH.stage_drilldown(grade_stage_history(spark, root), stage, grade, order_types, start, end)


def distinct_filter_values(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct values the dashboard filters offer."""
    t = _t(spark, root)
    parts = [
        t.shop_orders.select(F.lit("order_status").alias("field"), F.col("status").alias("value")),
        t.shop_payments.select(F.lit("payment_method").alias("field"), F.col("payment_method").alias("value")),
        t.shop_payments.select(F.lit("payment_status").alias("field"), F.col("status").alias("value")),
        t.stage_history.select(F.lit("stage_order_type").alias("field"), F.col("order_type").alias("value")),
        t.stage_history.select(F.lit("stage").alias("field"), F.col("stage").alias("value")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return (u.filter(F.col("value").isNotNull()).distinct()
            .orderBy("field", "value"))


def metric_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Metric messages whose time is missing or unusable, with their envelope."""
    return M.decode_metrics(_t(spark, root).topic_messages)[1]
