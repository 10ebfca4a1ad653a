"""Hand-worked cases for the grading edges, the hour rule, backorders, milestones and merges.

All orders, events and messages below are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from orderflow.functions.times import decode_packed_date, event_timestamp
from orderflow.operators import messages as M
from orderflow.plans import fulfilment as P
from orderflow.plans import ingest as PI
from tables import event, header, line, pick, route, rules_rows, ts, write_root

KEY_ACCOUNT = 10000000064356


def _by_order(df, col="order_id"):
    return {r[col]: r for r in df.collect()}


def test_key_account_order_with_late_stages_gives_one_historical_row(spark, tmp_path):
    # one key-account order, no lines and no route; created at 09:00, before the 13:00 cutoff
    evs = [event(1, c, f"2026-03-10 {9 + m // 60:02d}:{m % 60:02d}:00", offset=i)
           for i, (c, m) in enumerate([("CRT", 0), ("RLS", 10), ("PCK", 15), ("OSC", 90), ("SPK", 150), ("SVC", 190)])]
    root = write_root(spark, tmp_path, {"order_headers": [header(1, KEY_ACCOUNT, "ZZZ")],
                                        "order_events": evs, "sla_rules": rules_rows()})
    rows = P.breach_report(spark, root, as_of="2026-03-10 11:30:00").collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.breach_scope == "HISTORICAL" and r.order_type == "KeyAccount"
    assert (r.pick_breach_state, r.stage_started_breach_state, r.stage_complete_breach_state,
            r.ship_breach_state) == (None, "Delayed", "Delayed", None)


def _open_pick_orders(spark, tmp_path):
    # four hot-shot orders with an open pick (limit 20 minutes) at different elapsed times
    as_of = ts("2026-03-10 12:00:00")
    elapsed = {1: (15, 59), 2: (16, 0), 3: (20, 0), 4: (20, 1)}
    evs = []
    for oid, (m, s) in elapsed.items():
        start = as_of - dt.timedelta(minutes=m, seconds=s)
        evs.append(event(oid, "CRT", (start - dt.timedelta(minutes=1)).strftime("%Y-%m-%d %H:%M:%S"), offset=oid * 10))
        evs.append(event(oid, "RLS", start.strftime("%Y-%m-%d %H:%M:%S"), offset=oid * 10 + 1))
    root = write_root(spark, tmp_path, {
        "order_headers": [header(o, ship_method="H01") for o in elapsed],
        "ship_routes": [route(350, "H01", "H", 1)], "order_events": evs, "sla_rules": rules_rows()})
    return root, "2026-03-10 12:00:00"


def test_realtime_grading_edges(spark, tmp_path):
    root, as_of = _open_pick_orders(spark, tmp_path)
    rep = _by_order(P.breach_report(spark, root, as_of=as_of).filter(F.col("breach_scope") == "REALTIME"))
    assert 1 not in rep
    assert [rep[o].pick_breach_state for o in (2, 3, 4)] == ["Moving Slow", "Delayed", "Delayed"]


def test_live_counts_and_table_edges(spark, tmp_path):
    root, as_of = _open_pick_orders(spark, tmp_path)
    assert P.live_delayed_count(spark, root, as_of=as_of).first().delayed_orders == 1
    assert P.live_slow_count(spark, root, as_of=as_of).first().slow_orders == 2
    table = P.live_breach_table(spark, root, as_of=as_of).collect()
    assert [r.order_id for r in table][0] == 4
    assert {r.order_id: r.breach_status for r in table} == {1: "Moving Slow", 2: "Moving Slow", 3: "Moving Slow", 4: "Delayed"}
    assert {r.order_id: r.elapsed_minutes for r in table} == {1: 16, 2: 16, 3: 20, 4: 20}
    assert {r.order_id: r.sla_used_pct for r in table}[1] == Decimal("80.0")


def test_hour_rule_cutoff(spark, tmp_path):
    evs = [event(1, "CRT", "2026-03-10 12:59:59"), event(2, "CRT", "2026-03-10 13:00:00")]
    root = write_root(spark, tmp_path, {"order_headers": [header(1, KEY_ACCOUNT), header(2, KEY_ACCOUNT)],
                                        "order_events": evs, "sla_rules": rules_rows()})
    ev = _by_order(P.sla_evaluation(spark, root))
    assert (ev[1].pick_sla_minutes, ev[1].stage_sla_minutes, ev[1].stage_complete_sla_minutes) == (45, 45, 60)
    assert (ev[2].pick_sla_minutes, ev[2].stage_sla_minutes, ev[2].stage_complete_sla_minutes) == (60, 60, 60)


def test_stage_history_grades(spark, tmp_path):
    rows = [dict(history_id=i, order_id=i, line_id=i, order_type_id=1, order_type="HotShot", stage="picked",
                 entered_ts=ts("2026-03-10 10:00:00"), completed_ts=ts("2026-03-10 10:20:00"),
                 duration_seconds=d, sla_target_minutes=20, sla_met=True)
            for i, d in enumerate([300, 301, 1199, 1200])]
    rows.append(dict(history_id=9, order_id=9, line_id=9, order_type_id=1, order_type="HotShot", stage="picked",
                     entered_ts=ts("2026-03-10 10:00:00"), completed_ts=None, duration_seconds=None,
                     sla_target_minutes=20, sla_met=None))
    root = write_root(spark, tmp_path, {"stage_history": rows})
    g = _by_order(PI.grade_stage_history(spark, root), "history_id")
    assert [g[i].sla_status for i in range(4)] == ["SLA Met", "Moving Slow", "Moving Slow", "Delayed"]
    assert all(g[i].sla_met for i in range(4))
    assert g[9].sla_status is None and g[9].duration_minutes is None
    assert [g[i].time_remaining for i in range(4)] == [15, 15, 0, 0]


def test_backorder_exchange_flags(spark, tmp_path):
    orders = {1: " ", 2: None, 3: "D"}
    root = write_root(spark, tmp_path, {
        "order_headers": [header(o) for o in orders],
        "order_lines": [line(o, 1, backorder_qty=1, exchange_flag=f) for o, f in orders.items()],
        "pick_headers": [pick(o) for o in orders], "sla_rules": rules_rows()})
    eff = _by_order(P.effective_order_types(spark, root))
    assert [eff[o].effective_order_type for o in (1, 2, 3)] == ["BO", "BO", "Ecommerce"]
    assert eff[3].total_backorder_qty is None and eff[3].has_backorder is False
    snap = _by_order(P.fulfilment_snapshot(spark, root))
    assert set(snap) == {1} and snap[1].status == "BO"


def test_earliest_versus_latest_milestones(spark, tmp_path):
    evs = [event(1, "PCK", "2026-03-10 10:00:00", offset=1), event(1, "PCK", "2026-03-10 10:05:00", offset=2)]
    root = write_root(spark, tmp_path, {"order_headers": [header(1)], "order_lines": [line(1, 1)],
                                        "pick_headers": [pick(1)], "order_events": evs, "sla_rules": rules_rows()})
    lc = P.order_lifecycle(spark, root).first()
    assert lc.pick_complete_ts == dt.datetime(2026, 3, 10, 10, 0) and lc.created_ts == dt.datetime(2026, 3, 10, 10, 0)
    snap = P.fulfilment_snapshot(spark, root).first()
    assert snap.pick_cmp_dt == "2026-03-10 10:05:00" and snap.order_dt is None and snap.status == "PickC"


def test_store_order_in_both_scopes(spark, tmp_path):
    evs = [event(1, c, t, offset=i) for i, (c, t) in enumerate(
        [("CRT", "2026-03-09 08:00:00"), ("RLS", "2026-03-09 08:01:00"), ("PCK", "2026-03-09 08:05:00"),
         ("SPK", "2026-03-09 09:00:00"), ("SVC", "2026-03-09 09:00:00")])]
    root = write_root(spark, tmp_path, {"order_headers": [header(1, ship_method="CPU")],
                                        "ship_routes": [route(350, "CPU", "C", 1)],
                                        "order_events": evs, "sla_rules": rules_rows()})
    rep = {r.breach_scope: r for r in P.breach_report(spark, root, as_of="2026-03-10 00:00:00").collect()}
    assert rep["REALTIME"].stage_started_breach_state == "Delayed"
    assert rep["HISTORICAL"].ship_breach_state == "Delayed"
    assert rep["HISTORICAL"].stage_started_breach_state is None


def test_event_time_forms(spark):
    df = spark.createDataFrame([("20250105", "93005"), ("2025-01-05", "09:30:05"), ("20250105", "250000"),
                                ("00000000", "1"), (None, "1"), ("20250105", None), ("20250105", "126000")],
                               "d string, t string")
    got = [r[0] for r in df.select(event_timestamp("d", "t")).collect()]
    assert got[:2] == [dt.datetime(2025, 1, 5, 9, 30, 5)] * 2
    assert got[2:] == [None] * 5


def test_packed_order_dates(spark):
    df = spark.createDataFrame([(3012026,), (12312025,), (2302026,), (None,), (-1,), (123456789,), (1012026,)], "p int")
    got = [r[0] for r in df.select(decode_packed_date("p")).collect()]
    assert got == [dt.date(2026, 3, 1), dt.date(2025, 12, 31), None, None, None, None, dt.date(2026, 1, 1)]


def _messages(spark, bodies):
    rows = [("orders", 0, i, ts("2026-03-25 10:00:00"), "c1", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, "
                                       "msg_key string, msg_value string")


def test_redelivered_order_keeps_first_total(spark):
    first = {"orderId": "o1", "customerId": "c1", "items": [{"productId": "p", "productName": "n", "price": 2.5,
                                                            "quantity": 2}], "totalAmount": 5.0,
             "status": "pending", "orderDate": "2026-03-20T10:00:00.000Z"}
    second = dict(first, status="completed", totalAmount=7.0)
    msgs = _messages(spark, [json.dumps(first), json.dumps(second), '{"orderId": "o2", "status"'])
    o = M.land_orders(msgs).collect()
    assert len(o) == 1 and o[0].status == "completed" and o[0].total_amount == Decimal("5.00")
    items = M.explode_order_items(msgs).collect()
    assert len(items) == 1 and items[0].price == Decimal("2.50") and items[0].quantity == 2
    dead = M.split_dead_letters(msgs)[1].collect()
    assert [d.reason for d in dead] == ["malformed"]


def test_landing_tie_breaks_and_null_replacement(spark, tmp_path):
    # made-up change records of one order: offsets tie across partitions, then journal sequence decides
    base = header(1)
    recs = [dict(base, kafka_partition=0, kafka_offset=5, journal_seq=1, ship_method="OLD"),
            dict(base, kafka_partition=1, kafka_offset=5, journal_seq=2, ship_method=None, customer_no=None),
            dict(base, kafka_partition=0, kafka_offset=4, journal_seq=9, ship_method="EARLY"),
            dict(header(2), kafka_offset=7, journal_seq=1, received_at=ts("2026-03-10 09:00:00"), po_number="A"),
            dict(header(2), kafka_offset=7, journal_seq=1, received_at=ts("2026-03-10 10:00:00"), po_number="B"),
            dict(header(2), kafka_offset=7, journal_seq=1, received_at=ts("2026-03-10 10:00:00"), po_number="B")]
    root = write_root(spark, tmp_path, {"order_headers": recs})
    got = _by_order(P.land_order_headers(spark, root))
    assert got[1].journal_seq == 2 and got[1].ship_method is None and got[1].customer_no is None
    assert got[2].po_number == "B" and len(got) == 2


def test_route_revisions_and_bad_rows(spark, tmp_path):
    rows = [route(350, " CPU ", "C", 1, change_seq=1), route(350, "CPU", "H", 2, change_seq=2),
            route(350, "CPU", "T", 3, change_seq=2), route(360, "   ", "R", 4), dict(route(1, "UPS", "X", 5), branch_id=None),
            route(370, "cpu", " ", 6)]
    root = write_root(spark, tmp_path, {"ship_routes": rows})
    got = {(r.branch_id, r.ship_method): r for r in P.load_ship_routes(spark, root).collect()}
    assert got[(350, "CPU")].route_type == "T" and got[(350, "CPU")].route_id == 3
    assert got[(370, "cpu")].route_type is None
    assert set(got) == {(350, "CPU"), (370, "cpu")}
    assert P.ship_route_bad_rows(spark, root).first().bad_rows == 2
