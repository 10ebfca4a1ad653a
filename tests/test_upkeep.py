"""Table upkeep, extract readers and dashboard filters, against brute-force expectations.

The route extract, rows and messages below are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from orderflow.operators import filters as FL
from orderflow.plans import commerce
from orderflow.sources.extracts import load_route_extract
from orderflow.sources.tables import read_table


def test_route_extract_trims_and_keeps_last_line(spark, tmp_path):
    path = tmp_path / "routes.csv"
    path.write_text("350,CPU  ,C,Store Counter   \n"
                    "350,  CPU,H,Hot Shot\n"
                    "360,TRF,  ,   \n"
                    "x,UPS,X,bad branch\n"
                    "370,   ,R,no method\n")
    routes, bad = load_route_extract(spark, str(path))
    got = {(r.branch_id, r.ship_method): (r.route_type, r.route_name) for r in routes.collect()}
    assert got == {(350, "CPU"): ("H", "Hot Shot"), (360, "TRF"): (None, None)}
    assert bad.count() == 2


def test_last_line_wins_over_several_files(spark, tmp_path):
    # The later file is the larger one, which Spark reads first.
    (tmp_path / "a.csv").write_text("350,CPU,C,old\n")
    (tmp_path / "b.csv").write_text("".join(f"{i},CPU,C,filler\n" for i in range(400, 900)) + "350,CPU,H,new\n")
    routes, _ = load_route_extract(spark, str(tmp_path))
    assert routes.filter("branch_id = 350").first().route_name == "new" and routes.count() == 501


def test_filter_report_variables(spark, odd):
    orders = read_table(spark, odd, "shop_orders")
    rows = orders.collect()
    lo, hi = dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 20)
    got = FL.filter_report(orders, "order_date", start="2026-03-10 00:00:00", end="2026-03-20 00:00:00",
                           closed=False, any_of={"status": ["completed", "pending"]}, regex={"order_id": "[0-4]"})
    want = [r for r in rows if r.order_date is not None and lo <= r.order_date < hi
            and r.status in ("completed", "pending") and r.order_id is not None
            and any(c in "01234" for c in r.order_id)]
    assert sorted(r.order_id for r in got.collect()) == sorted(r.order_id for r in want)
    assert commerce.order_count(spark, odd, status_like="comp%").first()[0] == \
        len([r for r in rows if r.status is not None and r.status.startswith("comp")])
    trailing = FL.filter_report(orders, "order_date", trailing="7 days", as_of="2026-04-01 00:00:00")
    assert trailing.count() == len([r for r in rows if dt.datetime(2026, 3, 25) <= r.order_date < dt.datetime(2026, 4, 1)])
    assert FL.filter_report(orders).count() == len(rows)


def test_insert_if_absent_and_delete_keys(spark):
    from orderflow.operators import landing as L
    # made-up rows: key k with a null key value that must match nulls
    target = spark.createDataFrame([("a", 1, "old"), (None, 2, "null-key")], "k string, pos int, v string")
    rows = spark.createDataFrame([("a", 5, "dup"), ("b", 7, "late"), ("b", 3, "early"), (None, 9, "dup-null")],
                                 "k string, pos int, v string")
    merged = {(r.k, r.v) for r in L.insert_if_absent(target, rows, ["k"], ["pos"]).collect()}
    assert merged == {("a", "old"), (None, "null-key"), ("b", "early")}
    kept = L.delete_keys(rows, spark.createDataFrame([("b",)], "k string"), ["k"])
    assert sorted(r.v for r in kept.collect()) == ["dup", "dup-null"]


def _as_text(df):
    from oracle import spark_rows
    return sorted(map(str, spark_rows(df)))


def test_landing_into_stored_table_is_replay_safe(spark, odd, tmp_path):
    from orderflow.operators import landing as L
    from orderflow.operators.snapshots import Store
    raw = read_table(spark, odd, "order_headers")
    store = Store(spark, str(tmp_path))

    def land(rows, version=None):
        return L.land_into_table(store, "headers", rows, L.HEADER_KEYS, L.HEADER_KEYS, L.CHANGE_ORDER, version)
    first, rest = raw.filter(F.col("kafka_partition") == 0), raw.filter(F.col("kafka_partition") != 0)
    land(first, 1)
    expected = _as_text(L.land_order_headers(raw)[0])
    assert _as_text(land(rest, 2)) == expected
    assert _as_text(land(rest, 2)) == expected  # run again after a failure
    assert _as_text(land(raw)) == expected
    assert store.version() > 2


def test_records_without_a_key_land_once_in_the_dead_letters(spark, odd, tmp_path):
    from orderflow.operators import landing as L
    from orderflow.operators.snapshots import Store
    # made-up rows: two of the records lose their order id
    raw = read_table(spark, odd, "order_headers").limit(6).withColumn("order_id", F.when(F.col("kafka_offset") % 3 > 0, F.col("order_id")))
    bad = raw.filter("order_id is null").distinct().count()
    store = Store(spark, str(tmp_path))
    for _ in range(2):
        L.land_into_table(store, "headers", raw, L.HEADER_KEYS, L.HEADER_KEYS, L.CHANGE_ORDER)
    assert bad and store.read("headers_dead_letters").count() == bad
