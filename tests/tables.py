"""Write small hand-made tables with the declared schemas into a folder the jobs can read."""

from __future__ import annotations

import datetime as dt
import os

from orderflow.sources.schemas import TABLES

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC timestamp from 'YYYY-MM-DD HH:MM:SS'."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


def write_root(spark, folder, tables: dict[str, list[dict]]) -> str:
    """Write every table (empty when not given) as ``<folder>/<name>.parquet``."""
    root = str(folder)
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


# Limits per order type, as the rules table stores them.
RULES = [
    ("KeyAccount", 60, 60, 60, 20, 120,
     '{"order_time_before_hour":13,"then":{"pick":45,"stage":45},"else":{"pick":60,"stage":60}}'),
    ("StoreFulfillment", 15, 15, 15, 10, 0, None),
    ("HotShot", 20, 20, 20, 10, 10, None),
    ("Transfer", 30, 30, 30, 10, 10, None),
    ("Route", 30, 30, 30, 10, 10, None),
    ("Ecommerce", 120, 120, 120, 40, 240, None),
    ("Regular", 120, 120, 120, 40, 240, None),
    ("BO", 9999, 9999, 9999, 9999, 9999, None),
]


def rules_rows() -> list[dict]:
    cols = ["order_type", "pick_sla_minutes", "stage_sla_minutes", "stage_complete_sla_minutes",
            "pack_sla_minutes", "ship_sla_minutes", "rules"]
    return [dict(zip(cols, r), updated_at=ts("2026-02-01 00:00:00")) for r in RULES]


def header(order_id: int, customer_no: int = 10000000100001, ship_method: str = "UPS", branch_id: int = 350,
           offset: int | None = None, record_status: int = 1, type_code: int = 3,
           packed: int = 3102026, received: str = "2026-03-10 08:00:00") -> dict:
    return dict(branch_id=branch_id, order_id=order_id, customer_no=customer_no, type_code=type_code,
                record_status=record_status, order_date_packed=packed, ship_method=ship_method,
                po_number="PO", change_op="PT", journal_seq=1, kafka_partition=0,
                kafka_offset=order_id if offset is None else offset, received_at=ts(received))


def route(branch_id: int, ship_method: str, route_type: str, route_id: int, change_seq: int = 1) -> dict:
    return dict(route_id=route_id, branch_id=branch_id, ship_method=ship_method, route_type=route_type,
                route_name=f"route {route_id}", change_seq=change_seq)


def event(order_id: int, code: str, at: str, branch_id: int = 350, offset: int = 0,
          order_date: dt.date | None = dt.date(2026, 3, 10)) -> dict:
    day, clock = at.split(" ")
    return dict(branch_id=branch_id, order_id=order_id, order_date=order_date, event_code=code,
                event_date=day.replace("-", ""), event_time=clock.replace(":", ""), event_user="U1",
                source_system="ERP", kafka_partition=0, kafka_offset=offset, received_at=ts(at))


def line(order_id: int, line_no: int, backorder_qty: int = 0, exchange_flag: str | None = " ",
         record_status: int = 1, branch_id: int = 350, offset: int = 0) -> dict:
    return dict(branch_id=branch_id, order_id=order_id, line_no=line_no, record_status=record_status,
                exchange_flag=exchange_flag, backorder_qty=backorder_qty, item_no="I1", qty_ordered=1,
                journal_seq=1, kafka_partition=0, kafka_offset=offset, received_at=ts("2026-03-10 08:00:00"))


def pick(order_id: int, branch_id: int = 350, company: int = 1, warehouse: int | None = None,
         picker: str | None = "P1", offset: int = 0) -> dict:
    return dict(company=company, warehouse=branch_id if warehouse is None else warehouse, branch_id=branch_id,
                order_id=order_id, picker=picker, printed_at=ts("2026-03-10 08:00:00"), kafka_partition=0,
                kafka_offset=offset, received_at=ts("2026-03-10 08:00:00"))
