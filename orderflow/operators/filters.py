"""Dashboard variables applied to any report: time ranges, value lists, regex and LIKE.

Every variable that is unset (``None``) adds no predicate at all, so Catalyst sees exactly the
filters in use and pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ts(v) -> Column:
    return v if isinstance(v, Column) else F.to_timestamp(F.lit(v))


def time_range(col: Column, start=None, end=None, closed: bool = True, trailing: str | None = None,
               as_of=None) -> Column | None:
    """Closed ``[start, end]``, half-open ``[start, end)`` or trailing ``[as_of - trailing, as_of)``.

    ``trailing`` is an interval such as ``'1 hour'`` or ``'7 days'``; with it, ``as_of`` is
    required and ``start``/``end`` are ignored.
    """
    if trailing is not None:
        if as_of is None:
            raise ValueError("a trailing range needs as_of")
        now = _ts(as_of)
        return (col >= now - F.expr(f"INTERVAL {trailing}")) & (col < now)
    cond = None
    if start is not None:
        cond = col >= _ts(start)
    if end is not None:
        upper = col <= _ts(end) if closed else col < _ts(end)
        cond = upper if cond is None else cond & upper
    return cond


def filter_report(df: DataFrame, time_col: str | None = None, start=None, end=None, closed: bool = True,
                  trailing: str | None = None, as_of=None, equals: Mapping[str, object] | None = None,
                  any_of: Mapping[str, Sequence] | None = None, regex: Mapping[str, str] | None = None,
                  like: Mapping[str, str] | None = None) -> DataFrame:
    """Apply the set variables; ``regex`` matches anywhere in the value (unanchored)."""
    preds: list[Column] = []
    if time_col is not None:
        t = time_range(F.col(time_col), start, end, closed, trailing, as_of)
        if t is not None:
            preds.append(t)
    for c, v in (equals or {}).items():
        if v is not None:
            preds.append(F.col(c) == F.lit(v))
    for c, vs in (any_of or {}).items():
        if vs is not None:
            preds.append(F.col(c).isin(*vs))
    for c, pattern in (regex or {}).items():
        if pattern is not None:
            preds.append(F.col(c).rlike(pattern))
    for c, pattern in (like or {}).items():
        if pattern is not None:
            preds.append(F.col(c).like(pattern))
    out = df
    for p in preds:
        out = out.filter(p)
    return out
