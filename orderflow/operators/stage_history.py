"""Per-line stage history: grading, rollups and drill-downs, and building the history from
the order model's milestones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.grading import severity_rank, stage_grade
from orderflow.functions.times import elapsed_micros, five_minute_bucket
from orderflow.operators.breaches import as_of_literal

STAGE_NAMES = ("picked", "staged", "stage_complete", "packed", "shipped")
SUMMARY, DETAIL = "summary", "detail"


def grade_stage_history(history: DataFrame) -> DataFrame:
    """Every row graded: Delayed at or over target, Moving Slow over 25 %, else SLA Met."""
    d = F.col("duration_seconds")
    minutes = F.round(d.cast("decimal(20,0)") / 60, 0).cast("bigint")
    return history.select(
        "history_id", "order_id", "line_id", "order_type", "stage", "entered_ts",
        minutes.alias("duration_minutes"), "sla_target_minutes",
        stage_grade(d, F.col("sla_target_minutes")).alias("sla_status"),
        (F.col("sla_target_minutes").cast("bigint") - minutes).alias("time_remaining"),
        "sla_met")


def sla_stage_events(history: DataFrame) -> DataFrame:
    """One breach event at the end of each completed stage."""
    return history.filter(F.col("completed_ts").isNotNull()).select(
        "history_id", "order_id", "line_id", "order_type", "stage",
        F.col("completed_ts").alias("event_time"), "duration_seconds", "sla_target_minutes",
        (~F.col("sla_met")).alias("breach"))


def stage_status_rollup(graded: DataFrame) -> DataFrame:
    """Graded stage rows per 5-minute bucket of entry time, order type, stage and grade."""
    return (graded.groupBy(five_minute_bucket("entered_ts").alias("bucket"), "order_type", "stage", "sla_status")
            .agg(F.count(F.lit(1)).alias("row_count")))


def _half_open(col: Column, start, end) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= as_of_literal(start))
    if end is not None:
        cond = cond & (col < as_of_literal(end))
    return cond


def _types(order_types) -> Column:
    return F.lit(True) if order_types is None else F.col("order_type").isin(*order_types)


def stage_status_trend(rollup: DataFrame, stage: str = "picked", order_types=None, start=None, end=None) -> DataFrame:
    """One stage's counts per bucket and grade over chosen order types and a half-open range."""
    r = rollup.filter((F.col("stage") == stage) & _types(order_types) & _half_open(F.col("bucket"), start, end))
    return r.groupBy("bucket", "sla_status").agg(F.sum("row_count").cast("bigint").alias("row_count"))


def stage_count_trend(rollup: DataFrame, stage: str = "picked", grade: str = "Delayed", order_types=None,
                      start=None, end=None) -> DataFrame:
    """One stage's count of one grade per bucket over chosen order types and a half-open range."""
    r = rollup.filter((F.col("stage") == stage) & (F.col("sla_status") == grade) & _types(order_types)
                      & _half_open(F.col("bucket"), start, end))
    return r.groupBy("bucket").agg(F.sum("row_count").cast("bigint").alias("row_count"))


def stage_summary_and_details(graded: DataFrame, stage: str = "picked", order_types=None,
                              start=None, end=None) -> DataFrame:
    """Counts per (type, grade) of one stage above its graded detail rows in the range."""
    g = graded.filter((F.col("stage") == stage) & _types(order_types))
    null_long = F.lit(None).cast("bigint")
    summary = (g.groupBy("order_type", "sla_status").agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(SUMMARY).alias("section"), "order_type", "sla_status", "row_count",
                       null_long.alias("history_id"), null_long.alias("order_id"),
                       null_long.alias("duration_minutes"), null_long.alias("time_remaining")))
    detail = (g.filter(_half_open(F.col("entered_ts"), start, end))
              .select(F.lit(DETAIL).alias("section"), "order_type", "sla_status", null_long.alias("row_count"),
                      "history_id", "order_id", "duration_minutes", "time_remaining"))
    both = summary.unionByName(detail)
    # history_id (unique) ends the sort key so that range partitioning can split long runs of
    # equal (type, grade, time remaining) rows; the order among such ties is free.
    return both.orderBy(F.when(F.col("section") == SUMMARY, 0).otherwise(1), F.col("order_type").asc_nulls_last(),
                        severity_rank(F.col("sla_status")), F.col("time_remaining").asc_nulls_last(),
                        F.col("history_id").asc_nulls_first())


def stage_drilldown(graded: DataFrame, stage: str = "picked", grade: str = "Delayed", order_types=None,
                    start=None, end=None, n: int = 500) -> DataFrame:
    """The newest graded rows (500 by default) of one stage and grade."""
    g = graded.filter((F.col("stage") == stage) & (F.col("sla_status") == grade) & _types(order_types)
                      & _half_open(F.col("entered_ts"), start, end))
    return (g.orderBy(F.col("entered_ts").desc(), F.col("history_id").desc()).limit(n)
            .select("history_id", "order_id", "line_id", "order_type", "entered_ts", "duration_minutes",
                    "sla_target_minutes", "time_remaining"))


# Five-stage layout: stage, start milestone, end milestone, limit column. Entry time is the
# completion of the stage, as the history records it.
HISTORY_LAYOUT = (
    ("picked", "pick_start_ts", "pick_complete_ts", "pick_sla_minutes"),
    ("staged", "created_ts", "stage_start_ts", "stage_sla_minutes"),
    ("stage_complete", "stage_start_ts", "stage_complete_ts", "stage_complete_sla_minutes"),
    ("packed", "stage_complete_ts", "stage_complete_ts", "pack_sla_minutes"),
    ("shipped", "created_ts", "ship_ts", "ship_sla_minutes"),
)


# Four-stage layout: pick, stage, pack, and from the end of packing to shipping; here the
# entry time is the start of the stage.
FOUR_STAGE_LAYOUT = (
    ("pick", "pick_start_ts", "pick_complete_ts", "pick_sla_minutes"),
    ("stage", "stage_start_ts", "stage_complete_ts", "stage_complete_sla_minutes"),
    ("pack", "stage_complete_ts", "stage_complete_ts", "pack_sla_minutes"),
    ("ship", "stage_complete_ts", "ship_ts", "ship_sla_minutes"),
)


def stage_history_from_milestones(evaluation: DataFrame, type_ids: DataFrame, layout=HISTORY_LAYOUT,
                                  entered_at_start: bool = False) -> DataFrame:
    """One history row per order and finished stage: whole seconds, target and ``sla_met``
    (duration at or under target). ``type_ids`` maps order type names to ids; ``layout`` lists
    (stage, start, end, limit) and ``entered_at_start`` picks the stage start (else its end) as
    the entry time."""
    rows = F.array(*[
        F.struct(F.lit(i).alias("stage_no"), F.lit(name).alias("stage"), F.col(end).alias("completed_ts"),
                 F.col(start if entered_at_start else end).alias("entered_ts"),
                 F.floor(elapsed_micros(start, end) / 1_000_000).cast("bigint").alias("duration_seconds"),
                 F.col(limit).alias("sla_target_minutes"))
        for i, (name, start, end, limit) in enumerate(layout)])
    flat = (evaluation.select("branch_id", "order_id", "order_type", F.inline(rows))
            .filter(F.col("duration_seconds").isNotNull()))
    flat = flat.join(type_ids, "order_type", "left")
    return flat.select(
        F.xxhash64("branch_id", "order_id", "stage_no").alias("history_id"), "order_id",
        F.col("order_id").alias("line_id"), "order_type_id", "order_type", "stage",
        "entered_ts", "completed_ts", "duration_seconds", "sla_target_minutes",
        (F.col("duration_seconds") <= F.col("sla_target_minutes").cast("bigint") * 60).alias("sla_met"))
