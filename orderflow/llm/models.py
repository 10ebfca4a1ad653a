"""Small helpers for fitting models on labelled rows and for keeping them in a worker."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEPT: dict[tuple[str, str], object] = {}


def kept_in_worker(kind: str, key: str, make: Callable[[], object]) -> object:
    """``make()``, kept between the tasks of one Python worker.

    Only the latest object is held: Spark hands a worker on from stage to stage, and tables of
    models that are no longer in use would add up.
    """
    if (kind, key) not in _KEPT:
        _KEPT.clear()
        _KEPT[kind, key] = make()
    return _KEPT[kind, key]


def with_id(rows: DataFrame, *columns: str) -> DataFrame:
    """The named columns, and ``doc_id`` where ``rows`` has one."""
    return rows.select(*(c for c in rows.columns if c == "doc_id"), *columns)


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows (all, if fewer), chosen by a hash of the whole row and so the same every time.

    With a ``doc_id`` among the columns, copies of a text are chosen one by one, so that a text
    that many rows share doesn't come in with all of them.
    """
    total = rows.count()
    if total <= size:
        return rows
    return rows.filter(F.pmod(F.xxhash64(*rows.columns, F.lit("sample")), F.lit(1 << 20)) < int((1 << 20) * size / total))
