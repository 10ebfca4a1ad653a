"""Stored tables: what readers see, which files a change leaves alone, and changes made again.

The rows are made up for the tests.
"""

import os

from pyspark.sql import functions as F
from orderflow.operators.snapshots import Store


def keep_latest(stored, new):
    return stored.unionByName(new).groupBy("id").agg(F.max("value").alias("value"))


def rows(spark, found):
    return spark.createDataFrame(found, "id long, value int")


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_tables_of_a_change_appear_together_and_empty_ones_count(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert store.version() is None and store.read("a") is None
    change = store.change()
    change.replace("a", rows(spark, [(1, 1)]))
    change.replace("b", rows(spark, [(2, 2)]))
    assert store.read("a") is None
    first = change.publish()
    change = store.change()
    change.replace("a", rows(spark, []))
    assert store.read("a").count() == 1
    assert change.publish() > first
    assert store.read("a").count() == 0 and store.read("b").count() == 1 and store.read("a", first).count() == 1


def test_a_batch_with_one_key_leaves_all_other_files(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    change = store.change()
    change.upsert("t", rows(spark, [(i, i) for i in range(500)]), ["id"], keep_latest, buckets=16)
    change.publish()
    before = files(tmp_path / "tables")
    paths = store.tables(store.version())["t"].paths
    change = store.change()
    change.upsert("t", rows(spark, [(7, 1000)]), ["id"], keep_latest)
    change.publish()
    after = store.tables(store.version())["t"].paths
    assert {k: v for k, v in files(tmp_path / "tables").items() if k in before} == before
    assert len(paths) == len(after) == 16 and sum(paths[b] != after[b] for b in paths) == 1
    assert {tuple(r) for r in store.read("t").collect()} == {(i, 1000 if i == 7 else i) for i in range(500)}


def test_a_change_made_again_starts_from_the_snapshot_before_it(spark, tmp_path):
    store = Store(spark, str(tmp_path))

    def add(stored, new):
        return stored.unionByName(new).groupBy("id").agg(F.sum("value").cast("int").alias("value"))
    for version in (1, 2, 2, 2, 3):
        change = store.change(version)
        change.upsert("t", rows(spark, [(1, 1), (version * 10, 5)]), ["id"], add, buckets=4)
        change.publish()
    assert {tuple(r) for r in store.read("t").collect()} == {(1, 3), (10, 5), (20, 5), (30, 5)}
    change = store.change()
    change.upsert("t", rows(spark, []), ["id"], add)
    change.publish()
    assert store.read("t").count() == 4
