"""Service-level breaches of the four graded fulfilment stages.

The evaluation is scanned once: both scopes (REALTIME and HISTORICAL) and all four stages are
laid out as arrays of structs and flattened with ``inline``, instead of one scan per scope or
stage that a union would need. Counting is a grouped count with map-side partial aggregation,
so even a bucket that holds a third of all orders ships one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.grading import (DELAYED, MOVING_SLOW, SLA_MET, breach_state,
                                         over_limit, within_slow_band)
from orderflow.functions.times import (MICROS_PER_MINUTE, elapsed_micros, five_minute_bucket,
                                       micros, whole_minutes)
from orderflow.operators.fulfilment import workflow_status

REALTIME = "REALTIME"
HISTORICAL = "HISTORICAL"

# Graded stages: name, start milestone, end milestone, limit column.
STAGES = (
    ("pick", "pick_start_ts", "pick_complete_ts", "pick_sla_minutes"),
    ("stage_started", "pick_complete_ts", "stage_start_ts", "stage_sla_minutes"),
    ("stage_complete", "stage_start_ts", "stage_complete_ts", "stage_complete_sla_minutes"),
    ("ship", "stage_complete_ts", "ship_ts", "ship_sla_minutes"),
)
STATE_COLUMNS = [f"{name}_breach_state" for name, *_ in STAGES]


def as_of_literal(as_of) -> Column:
    """A timestamp column from text, a datetime or a column."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    return F.lit(as_of)


def realtime_state(start: str, end: str, limit: str, now: Column) -> Column:
    """State at ``now`` of a stage that has begun and not ended; null for all others."""
    open_stage = F.col(start).isNotNull() & F.col(end).isNull()
    return F.when(open_stage, breach_state(micros(now) - micros(start), F.col(limit)))


def _historical_state(start: str, end: str, limit: str) -> Column:
    return F.when(F.col("ship_ts").isNotNull(),
                  breach_state(elapsed_micros(start, end), F.col(limit)))


def breach_report(evaluation: DataFrame, as_of) -> DataFrame:
    """One row per order and scope with at least one graded stage.

    REALTIME grades each open stage (start set, end missing) on ``as_of - start``; HISTORICAL
    grades each finished stage of shipped orders on ``end - start``.
    """
    now = as_of_literal(as_of)
    scopes = F.array(
        F.struct(F.lit(REALTIME).alias("breach_scope"),
                 *[realtime_state(s, e, l, now).alias(c) for (_, s, e, l), c in zip(STAGES, STATE_COLUMNS)]),
        F.struct(F.lit(HISTORICAL).alias("breach_scope"),
                 *[_historical_state(s, e, l).alias(c) for (_, s, e, l), c in zip(STAGES, STATE_COLUMNS)]),
    )
    flat = evaluation.select("branch_id", "order_id", "order_type", "created_ts",
                             F.inline(scopes))
    any_state = F.lit(False)
    for c in STATE_COLUMNS:
        any_state = any_state | F.col(c).isNotNull()
    return flat.filter(any_state).select("branch_id", "order_id", "order_type", "created_ts",
                                         "breach_scope", *STATE_COLUMNS)


def breach_stage_rows(report: DataFrame) -> DataFrame:
    """One row per breached stage of a report row: (bucket, stage, type, scope, status)."""
    stages = F.array(*[F.struct(F.lit(name).alias("stage"), F.col(c).alias("sla_status"))
                       for (name, *_), c in zip(STAGES, STATE_COLUMNS)])
    flat = report.select(five_minute_bucket("created_ts").alias("bucket"), "order_type",
                         "breach_scope", F.inline(stages))
    return flat.filter(F.col("sla_status").isin(DELAYED, MOVING_SLOW))


def breach_rollup(report: DataFrame) -> DataFrame:
    """Breach counts per 5-minute bucket of creation time, stage, type, scope and state."""
    return (breach_stage_rows(report)
            .groupBy("bucket", "stage", "order_type", "breach_scope", "sla_status")
            .agg(F.count(F.lit(1)).alias("order_count")))


def _in_range(col: Column, start, end) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= as_of_literal(start))
    if end is not None:
        cond = cond & (col < as_of_literal(end))
    return cond


def breach_trend(rollup: DataFrame, stage: str = "pick", scopes=None, order_types=None,
                 start=None, end=None) -> DataFrame:
    """One stage's rollup rows passing the filters, unchanged and ordered by bucket."""
    cond = (F.col("stage") == stage) & _in_range(F.col("bucket"), start, end)
    if scopes is not None:
        cond = cond & F.col("breach_scope").isin(*scopes)
    if order_types is not None:
        cond = cond & F.col("order_type").isin(*order_types)
    return (rollup.filter(cond)
            .select("bucket", "order_type", "breach_scope", "sla_status", "order_count")
            .orderBy("bucket", "order_type", "breach_scope", "sla_status"))


def breach_summary(report: DataFrame, scopes=(REALTIME, HISTORICAL), order_types=None) -> DataFrame:
    """Breached stages counted per (stage, order type, state) over the chosen scopes."""
    r = report.filter(F.col("breach_scope").isin(*scopes))
    if order_types is not None:
        r = r.filter(F.col("order_type").isin(*order_types))
    return (breach_stage_rows(r).groupBy("stage", "order_type", "sla_status")
            .agg(F.count(F.lit(1)).alias("order_count")))


# Open stages watched by the live view: name, start, end, limit expression.
def _live_stages():
    return (
        ("Pick", "pick_start_ts", "pick_complete_ts", F.col("pick_sla_minutes")),
        ("Stage", "stage_start_ts", "stage_complete_ts", F.col("stage_complete_sla_minutes")),
        ("Ship", "stage_complete_ts", "ship_ts", F.col("pack_sla_minutes") + F.col("ship_sla_minutes")),
    )


def _filter_types(evaluation: DataFrame, order_types) -> DataFrame:
    return evaluation if order_types is None else evaluation.filter(F.col("order_type").isin(*order_types))


def live_delayed_count(evaluation: DataFrame, as_of, order_types=None) -> DataFrame:
    """Orders with any open stage strictly over its limit at ``as_of``."""
    now = micros(as_of_literal(as_of))
    hit = F.lit(False)
    for _, s, e, lim in _live_stages():
        hit = hit | F.coalesce(F.col(s).isNotNull() & F.col(e).isNull()
                               & over_limit(now - micros(s), lim), F.lit(False))
    return _filter_types(evaluation, order_types).agg(F.count_if(hit).alias("delayed_orders"))


def live_slow_count(evaluation: DataFrame, as_of, order_types=None) -> DataFrame:
    """Orders with any open stage between 80 % and 100 % of its limit (inclusive) at ``as_of``."""
    now = micros(as_of_literal(as_of))
    hit = F.lit(False)
    for _, s, e, lim in _live_stages():
        hit = hit | F.coalesce(F.col(s).isNotNull() & F.col(e).isNull()
                               & within_slow_band(now - micros(s), lim), F.lit(False))
    return _filter_types(evaluation, order_types).agg(F.count_if(hit).alias("slow_orders"))


def live_breach_table(evaluation: DataFrame, as_of, order_types=None) -> DataFrame:
    """Each open stage that has used at least 80 % of its limit (on rounded minutes)."""
    now = micros(as_of_literal(as_of))
    stages = F.array(*[
        F.struct(F.lit(name).alias("stage_name"),
                 F.when(F.col(s).isNotNull() & F.col(e).isNull(), now - micros(s)).alias("elapsed_us"),
                 lim.cast("int").alias("sla_minutes"))
        for name, s, e, lim in _live_stages()])
    flat = (_filter_types(evaluation, order_types)
            .select("order_type", "branch_id", "order_id", F.inline(stages))
            .filter(F.col("elapsed_us").isNotNull() & F.col("sla_minutes").isNotNull()))
    minutes = F.expr(f"(elapsed_us + {MICROS_PER_MINUTE // 2}) div {MICROS_PER_MINUTE}").cast("int")
    flat = flat.withColumn("elapsed_minutes", minutes)
    flat = flat.filter(F.col("elapsed_minutes") * 5 >= F.col("sla_minutes") * 4)
    status = F.when(F.col("elapsed_us") > F.col("sla_minutes").cast("bigint") * MICROS_PER_MINUTE,
                    F.lit(DELAYED)).otherwise(F.lit(MOVING_SLOW))
    pct = F.round(F.try_divide(F.col("elapsed_minutes").cast("decimal(20,0)") * 100,
                               F.col("sla_minutes").cast("decimal(20,0)")), 1).cast("decimal(10,1)")
    out = flat.select("order_type", "stage_name", status.alias("breach_status"), "branch_id",
                      "order_id", "elapsed_minutes", "sla_minutes",
                      (F.col("sla_minutes") - F.col("elapsed_minutes")).alias("time_remaining"),
                      pct.alias("sla_used_pct"))
    return out.orderBy(F.when(F.col("breach_status") == DELAYED, 0).otherwise(1),
                       F.col("sla_used_pct").desc_nulls_last(), "branch_id", "order_id", "stage_name")


def order_sla_durations(evaluation: DataFrame) -> DataFrame:
    """Whole minutes per stage, cycle time, finished-stage statuses and the current status."""
    def status(start, end, limit):
        return breach_state(elapsed_micros(start, end), F.col(limit), otherwise=SLA_MET)

    ship_minutes = whole_minutes("stage_complete_ts", "ship_ts")
    return evaluation.select(
        "branch_id", "order_id", "order_type", F.col("created_ts").alias("order_time"),
        whole_minutes("pick_start_ts", "pick_complete_ts").alias("pick_minutes"),
        whole_minutes("stage_start_ts", "stage_complete_ts").alias("stage_minutes"),
        F.when(F.col("stage_complete_ts").isNotNull(), F.lit(0).cast("bigint")).alias("pack_minutes"),
        ship_minutes.alias("ship_minutes"),
        ship_minutes.alias("pack_ship_minutes"),
        whole_minutes("created_ts", "ship_ts").alias("cycle_minutes"),
        status("pick_start_ts", "pick_complete_ts", "pick_sla_minutes").alias("pick_status"),
        status("stage_start_ts", "stage_complete_ts", "stage_complete_sla_minutes").alias("stage_status"),
        status("stage_complete_ts", "ship_ts", "ship_sla_minutes").alias("ship_status"),
        workflow_status().alias("current_status"))


def pick_status_rollup(durations: DataFrame) -> DataFrame:
    """Orders per 5-minute bucket of order time, order type and pick status."""
    return (durations.groupBy(five_minute_bucket("order_time").alias("bucket"), "order_type", "pick_status")
            .agg(F.count(F.lit(1)).alias("order_count")))


def _duration_filter(durations: DataFrame, order_types, pick_status, start, end) -> DataFrame:
    cond = _in_range(F.col("order_time"), start, end)
    if order_types is not None:
        cond = cond & F.col("order_type").isin(*order_types)
    if pick_status is not None:
        cond = cond & (F.col("pick_status") == pick_status)
    return durations.filter(cond)


def order_sla_trend(durations: DataFrame, order_types=None, pick_status=None, start=None, end=None) -> DataFrame:
    """Per-order statuses in time order for chosen types, pick status and half-open range."""
    return (_duration_filter(durations, order_types, pick_status, start, end)
            .select("order_time", "order_type", "branch_id", "order_id", "pick_status",
                    "stage_status", "ship_status")
            .orderBy("order_time", "branch_id", "order_id"))


def order_sla_details(durations: DataFrame, order_types=None, pick_status=None, start=None,
                      end=None, n: int = 500) -> DataFrame:
    """The newest ``n`` orders (ties at the cut to greater branch, then order)."""
    return (_duration_filter(durations, order_types, pick_status, start, end)
            .orderBy(F.col("order_time").desc_nulls_last(), F.col("branch_id").desc(), F.col("order_id").desc())
            .limit(n)
            .select("order_time", "order_type", "branch_id", "order_id", "pick_minutes",
                    "stage_minutes", "ship_minutes", "cycle_minutes", "current_status"))
