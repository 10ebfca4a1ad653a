"""Alerts, backlog, rule changes and landing checks on small cases worked out by hand. All rows are made up."""

import datetime as dt
from decimal import Decimal

from orderflow.functions.times import decode_order_date
from orderflow.plans import commerce, fulfilment
from tables import event, header, rules_rows, ts, write_root


def clock(t):
    return t.strftime("%H:%M:%S")


def model(spark, tmp_path):
    """Ecommerce orders: every stage has 120 minutes, shipping 240."""
    events = [event(1, "CRT", "2026-03-10 08:00:00"), event(1, "RLS", "2026-03-10 08:10:00"), event(1, "PCK", "2026-03-10 10:10:00"),
              event(2, "CRT", "2026-03-10 08:00:00"), event(2, "RLS", "2026-03-10 09:00:00"), event(2, "OSC", "2026-03-10 09:30:00"),
              event(2, "SVC", "2026-03-10 12:00:00"), event(3, "CRT", "2026-03-10 08:00:00")]
    events = [dict(e, kafka_offset=i) for i, e in enumerate(events)]
    return write_root(spark, tmp_path / "in", {"order_headers": [header(i) for i in (1, 2, 3)], "order_events": events, "sla_rules": rules_rows()})


def test_alerts_are_raised_at_their_moment_and_not_after_the_end(spark, tmp_path):
    root = model(spark, tmp_path)
    got = {(r.order_id, r.stage, r.level): clock(r.raised_at) for r in fulfilment.sla_alert_log(spark, root, "2026-03-10 12:10:00").collect()}
    # Order 1 ends picking exactly at its limit, and the next stage reaches its own at as_of.
    assert got == {(1, "pick", "Moving Slow"): "09:46:00", (1, "pick", "Delayed"): "10:10:00",
                   (1, "stage_started", "Moving Slow"): "11:46:00", (1, "stage_started", "Delayed"): "12:10:00",
                   (2, "pick", "Moving Slow"): "10:36:00", (2, "pick", "Delayed"): "11:00:00",
                   (2, "stage_complete", "Moving Slow"): "11:06:00", (2, "stage_complete", "Delayed"): "11:30:00"}


def test_backlog_counts_each_order_in_its_furthest_stage(spark, tmp_path):
    root = model(spark, tmp_path)
    rows = fulfilment.stage_backlog(spark, root, "2026-03-10 09:00:00", "2026-03-10 13:00:00").collect()
    got = {(clock(r.snapshot_ts)[:2], r.stage): (r.open_count, r.slow_count, r.delayed_count) for r in rows}
    assert got == {("09", "pick"): (2, 0, 0), ("10", "pick"): (1, 1, 0), ("10", "stage_complete"): (1, 0, 0),
                   ("11", "stage_started"): (1, 0, 0), ("11", "stage_complete"): (1, 0, 0),
                   ("12", "stage_started"): (1, 1, 0), ("13", "stage_started"): (1, 0, 1)}


def test_order_dates_in_both_packed_forms(spark):
    cases = {3012026: dt.date(2026, 3, 1), 26060: dt.date(2026, 3, 1), 12312025: dt.date(2025, 12, 31), 24366: dt.date(2024, 12, 31), 25366: None,
             60: dt.date(2000, 2, 29), 26000: None, 0: None, -5: None, 301202: None, 123456789: None, 13012026: None, None: None}
    rows = spark.createDataFrame([(k,) for k in cases], "p int").select("p", decode_order_date("p").alias("d")).collect()
    assert {r.p: r.d for r in rows} == cases


def test_daily_figures_and_reconciliation_on_single_sided_days(spark, tmp_path):
    order = dict(customer_id="c", status="completed", order_date=ts("2026-03-01 10:00:00"))
    pay = dict(customer_id="c", payment_method="paypal", status="completed", transaction_date=ts("2026-03-02 10:00:00"))
    root = write_root(spark, tmp_path / "shop", {
        "shop_orders": [dict(order, order_id="a", total_amount=Decimal(10)), dict(order, order_id="a", total_amount=Decimal(7), order_date=ts("2026-03-01 11:00:00")),
                        dict(order, order_id="b", total_amount=None), dict(order, order_id="d", total_amount=Decimal(3)), dict(order, order_id="e", total_amount=Decimal(0))],
        "shop_payments": [dict(pay, payment_id="1", order_id="a", amount=Decimal(7)), dict(pay, payment_id="2", order_id="b", amount=Decimal(1)),
                          dict(pay, payment_id="3", order_id="x", amount=None), dict(pay, payment_id="4", order_id="d", amount=Decimal(9), status="failed"),
                          dict(pay, payment_id="5", order_id=None, amount=Decimal(9)), dict(pay, payment_id="6", order_id="e", amount=Decimal(1))]})
    got = {r.order_id: (r.state, r.payment_count) for r in commerce.payment_reconciliation(spark, root).collect()}
    assert got == {"a": ("paid", 1), "b": ("unknown", 1), "x": ("no_order", 1), "d": ("unpaid", 0), "e": ("overpaid", 1)}
    from orderflow.operators.commerce import daily_kpis
    days = {str(r.day): tuple(r)[1:] for r in daily_kpis(spark.read.parquet(f"{root}/shop_orders.parquet"), spark.read.parquet(f"{root}/shop_payments.parquet")).collect()}
    assert days["2026-03-01"][:3] == (5, 5, 1) and days["2026-03-01"][4] == 4 and days["2026-03-01"][5] == 0
    assert days["2026-03-02"][:3] == (0, 0, 0) and days["2026-03-02"][4] is None and days["2026-03-02"][5:] == (6, 18)
