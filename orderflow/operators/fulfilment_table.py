"""The fulfilment table: one row per picked, active order with its static limits, workflow
status and the *latest* event of each milestone code whose order date matches the header.

Events are reduced to one row per (branch, order, order date) before they meet the orders,
so each order joins at most one event summary; lines and pick headers are reduced per order
first as well. The same core feeds the formatted snapshot, the metrics table on arrival times,
and the incremental rebuild.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.times import MICROS_PER_MINUTE, decode_packed_date, format_utc, micros
from orderflow.operators.fulfilment import (CREATED_CODES, ORDER_KEYS, PICK_COMPLETE_CODES,
                                            PICK_START_CODES, SHIPPED_CODES, STAGE_COMPLETE_CODES,
                                            STAGE_START_CODES, backorder_status, static_limits,
                                            workflow_status)

# Milestones of the fulfilment table, by code group.
TABLE_MILESTONES = (
    ("order", CREATED_CODES), ("pick_start", PICK_START_CODES), ("pick_complete", PICK_COMPLETE_CODES),
    ("stage_start", STAGE_START_CODES), ("stage_complete", STAGE_COMPLETE_CODES), ("ship", SHIPPED_CODES),
)
PICKING_COMPANY = 1
# An arrival time in microseconds, moved so that every year from 1 to 9999 is above zero, stays below this range.
ARRIVAL_RANGE = Decimal(10 ** 18)
ARRIVAL_SHIFT = 10 ** 17


def picked_orders(picks: DataFrame) -> DataFrame:
    """Orders having a pick header of company 1 in their own branch's warehouse (current pick
    headers or their change records give the same keys: company and warehouse are key parts)."""
    return (picks.filter((F.col("company") == PICKING_COMPANY) & (F.col("warehouse") == F.col("branch_id")))
            .select(*ORDER_KEYS).distinct())


def latest_event_summary(events: DataFrame) -> DataFrame:
    """Per (branch, order, order date): the latest event of each milestone group as a struct
    of (ts, recv), ties on the time going to the later arrival.

    Both times travel as one decimal number, the event time in front. Spark keeps the greatest number
    in a hash table, whereas for structs it would sort the whole event log.
    """
    both = micros("event_ts").cast("decimal(18,0)") * F.lit(ARRIVAL_RANGE) + F.coalesce(micros("received_at") + ARRIVAL_SHIFT, F.lit(0))
    aggs = [F.max(F.when(F.col("event_code").isin(*codes), both)).alias(f"_{name}") for name, codes in TABLE_MILESTONES]
    latest = events.groupBy("branch_id", "order_id", "order_date").agg(*aggs)

    def times(name: str) -> Column:
        arrival = F.pmod(F.col(name), F.lit(ARRIVAL_RANGE)).cast("long")
        ts = F.floor(F.col(name) / F.lit(ARRIVAL_RANGE)).cast("long")
        return F.when(F.col(name).isNotNull(), F.struct(
            F.timestamp_micros(ts).alias("ts"), F.timestamp_micros(F.when(arrival > 0, arrival - ARRIVAL_SHIFT)).alias("recv")))

    return latest.select("branch_id", "order_id", "order_date", *[times(f"_{name}").alias(f"_{name}") for name, _ in TABLE_MILESTONES])


def fulfilment_core(classified: DataFrame, lines: DataFrame, picking: DataFrame, events: DataFrame,
                    rules: DataFrame) -> DataFrame:
    """Picked active orders with a valid line, the stored limits of their base type, backorder
    flag and latest-event structs ``_order``, ``_pick_start`` ... ``_ship``. ``picking`` holds
    the keys of orders with a picking pick header (``picked_orders``); ``rules`` is the current
    limits lookup."""
    bo = backorder_status(lines, keep_null_exchange=False).select(*ORDER_KEYS, "has_backorder")
    orders = (static_limits(classified.join(picking, ORDER_KEYS, "left_semi").join(bo, ORDER_KEYS, "inner"), rules)
              .withColumn("order_date", decode_packed_date("order_date_packed")))
    summary = latest_event_summary(events)
    j = orders.join(summary, [*ORDER_KEYS, "order_date"], "left")
    names = {"ship": "_ship", "stage_complete": "_stage_complete", "stage_start": "_stage_start",
             "pick_complete": "_pick_complete", "pick_start": "_pick_start"}
    return j.withColumn("status", workflow_status(F.col("has_backorder"), names=names))


def fulfilment_snapshot(core: DataFrame) -> DataFrame:
    """Formatted fulfilment rows: type, status, static ship limit and nine milestone times."""
    def fmt(name: str) -> Column:
        return format_utc(F.col(f"_{name}.ts"))
    return core.select(
        "branch_id", "order_id", F.col("base_order_type").alias("order_type"), "status",
        F.col("ship_sla_minutes").alias("ship_sla"),
        fmt("order").alias("order_dt"), fmt("pick_start").alias("pick_strt_dt"),
        fmt("pick_complete").alias("pick_cmp_dt"), fmt("stage_start").alias("stage_strt_dt"),
        fmt("stage_complete").alias("stage_cmp_dt"), fmt("stage_complete").alias("pack_strt_dt"),
        fmt("stage_complete").alias("pack_cmp_dt"), fmt("ship").alias("ship_dt"), fmt("ship").alias("invoice_dt"))


def header_arrivals(raw_headers: DataFrame) -> DataFrame:
    """Greatest offset and arrival time over all change records of each order header."""
    return raw_headers.groupBy(*ORDER_KEYS).agg(F.max("kafka_offset").alias("latest_offset"),
                                                F.max("received_at").alias("last_update"))


def fulfilment_metrics(core: DataFrame, raw_headers: DataFrame) -> DataFrame:
    """The snapshot grain on arrival times, with a strict pick-breach flag and header arrivals."""
    recv = {name: F.col(f"_{name}.recv") for name, _ in TABLE_MILESTONES}
    pick_us = micros(recv["pick_complete"]) - micros(recv["pick_start"])
    limit_us = F.col("pick_sla_minutes").cast("bigint") * MICROS_PER_MINUTE
    breached = F.coalesce(pick_us > limit_us, F.lit(False))
    out = core.select(
        "branch_id", "order_id", F.col("base_order_type").alias("order_type"), "status",
        recv["order"].alias("order_received_at"), recv["pick_start"].alias("pick_start_received_at"),
        recv["pick_complete"].alias("pick_complete_received_at"),
        recv["stage_start"].alias("stage_start_received_at"),
        recv["stage_complete"].alias("stage_complete_received_at"), recv["ship"].alias("ship_received_at"),
        breached.alias("pick_sla_breached"))
    return out.join(header_arrivals(raw_headers), ORDER_KEYS, "left")
