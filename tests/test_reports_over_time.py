"""Header versions, shop baskets, returning customers, branch figures and forecasts on small cases worked out by hand. All rows are made up."""

import datetime as dt
from decimal import Decimal

from orderflow.operators import baskets as BA
from orderflow.plans import commerce, fulfilment
from orderflow.sources.schemas import TABLES
from tables import event, header, line, rules_rows, ts, write_root


def headers(spark, rows):
    schema = TABLES["order_headers"]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def day(n, clock="08:00:00"):
    return f"2026-03-{n:02} {clock}"


RECORDS = [header(1, offset=1, received=day(1)), header(1, offset=2, ship_method=" UPS ", received=day(2)),
           header(1, offset=3, ship_method="TRUCK", received=day(5)), header(1, offset=4, received=day(4)),
           header(1, offset=5, ship_method="  ", received=day(7)), header(2, offset=6, received=day(3))]
VERSIONS = [(1, 1, "UPS", 1, 5), (1, 2, "TRUCK", 5, 5), (1, 3, "UPS", 5, 7), (1, 4, None, 7, None), (2, 1, "UPS", 3, None)]


def versions(history):
    return sorted((r.order_id, r.version, r.ship_method, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect())


def test_products_count_once_per_order(spark):
    items = spark.createDataFrame([("o1", "a"), ("o1", "a"), ("o1", "b"), ("o2", "b"), ("o2", "a"), ("o3", "a"), ("o4", "c"), ("o4", None)],
                                  "order_id string, product_id string")
    assert [tuple(r) for r in BA.products_bought_together(items).collect()] == [("a", "b", 2, 3, 2, 2 * 4 / (3 * 2))]
    assert BA.products_bought_together(items.limit(0)).collect() == []


def test_customers_return_in_later_months(spark):
    orders = [("o1", "2025-12-31 23:59:59", "x", 10), ("o2", "2026-02-01 00:00:00", "x", None), ("o3", "2025-12-01 00:00:00", "y", 5),
              ("o3", "2026-01-01 00:00:00", "y", 7), ("o4", "2026-02-28 00:00:00", "x", 3), ("o5", "2026-02-28 00:00:00", None, 3)]
    df = spark.createDataFrame([(o, ts(t), c, a and Decimal(a)) for o, t, c, a in orders],
                               "order_id string, order_date timestamp, customer_id string, total_amount decimal(12,2)")
    assert sorted(tuple(r) for r in BA.customer_retention(df).collect()) == [
        (dt.date(2025, 12, 1), 0, 1, 1, 1, 10), (dt.date(2025, 12, 1), 2, 1, 1, 2, 3), (dt.date(2026, 1, 1), 0, 1, 1, 1, 7)]


def test_branch_figures_leave_backorders_out_of_shipped_ones(spark, tmp_path):
    events = [event(o, c, day(10, t)) for o, c, t in [
        (1, "CRT", "08:00:00"), (1, "RLS", "08:00:00"), (1, "PCK", "09:00:00"), (1, "SVC", "10:00:00"),
        (2, "CRT", "08:00:00"), (2, "RLS", "08:00:00"), (2, "PCK", "10:00:00"), (2, "SVC", "11:00:00"),
        (3, "CRT", "08:00:00"), (3, "SVC", "08:30:00"), (4, "CRT", "08:00:00")]]
    root = write_root(spark, tmp_path / "in", {
        "order_headers": [header(i) for i in (1, 2, 3, 4, 5)], "order_lines": [line(3, 1, backorder_qty=2)],
        "order_events": [dict(e, kafka_offset=i) for i, e in enumerate(events)], "sla_rules": rules_rows()})
    # Picking order 2 took exactly its limit of 120 minutes; order 5 has no events.
    got = fulfilment.branch_daily_scorecard(spark, root, str(tmp_path / "out")).collect()
    assert [tuple(r) for r in got] == [(350, dt.date(2026, 3, 10), 4, 1, 2, 1, 7200, 10800)]


def evaluation(spark, rows):
    return spark.createDataFrame([(350, i, t, ts(p), s and ts(s)) for i, (t, p, s) in enumerate(rows)],
                                 "branch_id int, order_id long, order_type string, pick_complete_ts timestamp, ship_ts timestamp")


def test_nine_in_ten_orders_ship_by_the_promised_time(spark, sf001):
    got = fulfilment.shipment_forecast(spark, sf001).join(fulfilment.sla_evaluation(spark, sf001).select("branch_id", "order_id", "ship_ts"),
                                                          ["branch_id", "order_id"]).filter("ship_ts IS NOT NULL")
    kept, n = got.selectExpr("avg(int(ship_ts <= promised_ship_ts))", "count(*)").first()
    assert n >= 500 and 0.85 <= kept <= 0.95


def test_shop_jobs_read_their_tables(spark, sf0001):
    assert commerce.customer_retention(spark, sf0001).filter("months_since = 0 AND active_count <> cohort_size").isEmpty()
