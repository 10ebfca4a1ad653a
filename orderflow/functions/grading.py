"""Grading of elapsed times against minute limits.

Comparisons are done in integer microseconds (``5 * elapsed >= 4 * limit`` for 80 %), so
durations landing exactly on a threshold are graded the same way on every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions.times import MICROS_PER_MINUTE

DELAYED = "Delayed"
MOVING_SLOW = "Moving Slow"
SLA_MET = "SLA Met"


def _limit_micros(limit_minutes: Column) -> Column:
    return limit_minutes.cast("bigint") * MICROS_PER_MINUTE


def breach_state(elapsed_us: Column, limit_minutes: Column, otherwise: str | None = None) -> Column:
    """``Delayed`` at or over the limit, ``Moving Slow`` at or over 80 %, else ``otherwise``.

    Null when the elapsed time or the limit is unknown.
    """
    lim = _limit_micros(limit_minutes)
    graded = (F.when(elapsed_us >= lim, F.lit(DELAYED))
              .when(elapsed_us * 5 >= lim * 4, F.lit(MOVING_SLOW))
              .otherwise(F.lit(otherwise)))
    return F.when(elapsed_us.isNotNull() & limit_minutes.isNotNull(), graded)


def over_limit(elapsed_us: Column, limit_minutes: Column) -> Column:
    """Strictly over the limit."""
    return elapsed_us > _limit_micros(limit_minutes)


def within_slow_band(elapsed_us: Column, limit_minutes: Column) -> Column:
    """Between 80 % and 100 % of the limit, both ends inclusive."""
    lim = _limit_micros(limit_minutes)
    return (elapsed_us * 5 >= lim * 4) & (elapsed_us <= lim)


def stage_grade(duration_seconds: Column, target_minutes: Column) -> Column:
    """Stage-history grade: ``Delayed`` at or over target, ``Moving Slow`` over 25 %, else met."""
    t = target_minutes.cast("bigint") * 60
    d = duration_seconds.cast("bigint")
    graded = (F.when(d >= t, F.lit(DELAYED))
              .when(d * 4 > t, F.lit(MOVING_SLOW))
              .otherwise(F.lit(SLA_MET)))
    return F.when(d.isNotNull() & t.isNotNull(), graded)


def round_half_away(value: Column, scale: int = 0) -> Column:
    """Round a decimal-typed value half away from zero (Spark's ``round`` on decimals)."""
    return F.round(value, scale)


def severity_rank(status: Column) -> Column:
    """Sort key: Delayed, Moving Slow, SLA Met, then null."""
    return (F.when(status == DELAYED, 0).when(status == MOVING_SLOW, 1)
            .when(status == SLA_MET, 2).otherwise(3))
