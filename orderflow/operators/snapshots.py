"""Stored tables published as snapshots.

A store is a folder of tables and a small manifest that names the files of each. A change writes new
files beside the old ones and then publishes a manifest, in one step. Readers therefore see all tables
of a change or none of them, an empty table is seen as empty, and no file is rewritten that someone may
be reading.

Tables are replaced whole or kept in buckets by a hash of their key. An upsert then reads and writes
only the buckets that its rows fall into; the others keep their files.

One writer at a time may publish to a store. Files that no manifest in use names any more can be removed
by whatever retention rule the storage has; nothing here deletes them.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Buckets of a new table; large tables want more, so that a bucket fits a few tasks.
BUCKETS = 8
BUCKET = "key_bucket"
MANIFEST = "version long, table_name string, table_schema string, buckets int, bucket int, path string"

Combine = Callable[[DataFrame, DataFrame], DataFrame]


def holds_nothing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written yet; any other failure is a real one."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@dataclass(frozen=True)
class _Table:
    """What the manifest says of one table: its columns and the folder of each bucket that has rows."""

    schema: str
    buckets: int
    paths: dict[int, str]


class Store:
    """The snapshots under one root folder. ``buckets`` counts for tables that are yet to be made."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root, self.buckets = spark, root, buckets

    def _manifests(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST).parquet(os.path.join(self.root, "manifest"))
        except AnalysisException as e:
            if not holds_nothing(e):
                raise
            return None

    def version(self, below: int | None = None) -> int | None:
        """Number of the newest snapshot (with ``below``, of the newest before that one), or None."""
        found = self._manifests()
        if found is None:
            return None
        return (found if below is None else found.filter(F.col("version") < below)).agg(F.max("version")).first()[0]

    def tables(self, version: int | None) -> dict[str, _Table]:
        """The tables of a snapshot. Its manifest has a row per bucket, so the driver reads few."""
        if version is None:
            return {}
        found: dict[str, _Table] = {}
        for row in self._manifests().filter(F.col("version") == version).collect():
            table = found.setdefault(row["table_name"], _Table(row["table_schema"], row["buckets"], {}))
            if row["path"] is not None:
                table.paths[row["bucket"]] = row["path"]
        return found

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """A table as of a snapshot, by default the newest; None if the snapshot has no such table."""
        table = self.tables(self.version() if version is None else version).get(name)
        return None if table is None else self._rows(table, table.paths)

    def _rows(self, table: _Table, buckets) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(table.schema))
        paths = [os.path.join(self.root, path) for bucket, path in table.paths.items() if bucket in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def change(self, version: int | None = None) -> Change:
        """Start a change. By default it is numbered by the time, and after the newest snapshot.

        A change that is made again after a failure takes the same ``version``: it starts from the snapshot
        before that one and replaces what it wrote the first time.
        """
        if version is None:
            version = max(time.time_ns() // 1_000_000, (self.version() or 0) + 1)
        return Change(self, version)


class Change:
    """Tables written together; :meth:`publish` makes all of them visible at once."""

    def __init__(self, store: Store, version: int):
        self.store, self.number = store, version
        self.before = store.tables(store.version(below=version))
        self.after = dict(self.before)

    def read(self, name: str) -> DataFrame | None:
        """A table as it was before this change."""
        table = self.before.get(name)
        return None if table is None else self.store._rows(table, table.paths)

    def written(self, name: str) -> DataFrame:
        """A table as this change leaves it, for further tables that are made from it."""
        return self.store._rows(self.after[name], self.after[name].paths)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Write a table anew, whatever it held before."""
        path = os.path.join("tables", name, f"version={self.number}")
        rows.write.mode("overwrite").parquet(os.path.join(self.store.root, path))
        self.after[name] = _Table(rows.schema.json(), 1, {0: path})

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str], combine: Combine, buckets: int | None = None) -> None:
        """Merge rows into a table kept in buckets by ``keys``.

        ``combine`` gets the stored rows of the buckets that ``rows`` fall into, and ``rows``; it returns what these
        buckets hold from now on. ``buckets`` counts for a new table only, instead of the store's own number.
        A bucket with very many rows is written by several tasks.
        """
        table = self.before.get(name)
        buckets = table.buckets if table else buckets or self.store.buckets
        place = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
        touched = {r[0] for r in rows.select(place).distinct().collect()}
        stored = self.store._rows(table, touched) if table else self.store.spark.createDataFrame([], rows.schema)
        merged = combine(stored, rows)
        path = os.path.join("tables", name, f"version={self.number}")
        (merged.withColumn(BUCKET, place).hint("rebalance", BUCKET)
         .write.mode("overwrite").partitionBy(BUCKET).parquet(os.path.join(self.store.root, path)))
        written = self.store.spark.read.schema(f"{BUCKET} int").parquet(os.path.join(self.store.root, path))
        paths = {b: p for b, p in (table.paths if table else {}).items() if b not in touched}
        paths.update({r[0]: os.path.join(path, f"{BUCKET}={r[0]}") for r in written.distinct().collect()})
        self.after[name] = _Table(merged.schema.json(), buckets, paths)

    def publish(self) -> int:
        """Let readers see the tables written since the change began; the other tables stay as they were."""
        rows = [(name, t.schema, t.buckets, bucket, path) for name, t in self.after.items() for bucket, path in (t.paths or {None: None}).items()]
        names = [f.split(" ")[0] for f in MANIFEST.split(", ")]
        frame = self.store.spark.createDataFrame(rows, MANIFEST.split(", ", 1)[1]).coalesce(1)
        frame.select(*names[1:]).write.mode("overwrite").parquet(os.path.join(self.store.root, "manifest", f"version={self.number}"))
        return self.number

