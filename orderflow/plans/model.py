"""The fulfilment model over one folder of landed tables, built lazily step by step.

Each property is a lazy DataFrame; nothing runs until a job asks for rows. Jobs share the
steps, so e.g. the breach report and the live counts read the same evaluation plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import breaches as B
from orderflow.operators import fulfilment as FU
from orderflow.operators import fulfilment_table as FT
from orderflow.operators import landing as L
from orderflow.session import use_job_conf
from orderflow.sources.tables import Tables

DEFAULT_AS_OF = "2026-04-01 00:00:00"

# Columns of the change records that the model reads (ordering columns included).
HEADER_COLUMNS = ["branch_id", "order_id", "customer_no", "type_code", "record_status", "order_date_packed",
                  "ship_method", "journal_seq", "kafka_offset", "received_at"]
LINE_COLUMNS = ["branch_id", "order_id", "line_no", "record_status", "exchange_flag", "backorder_qty",
                "journal_seq", "kafka_offset", "received_at"]


class FulfilmentModel:
    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                 milestones: DataFrame | None = None, orders: DataFrame | None = None):
        """``milestones`` replaces the event log with per-order milestone rows kept by a stream;
        ``orders`` replaces the classified, backorder-flagged orders (e.g. a persisted snapshot
        reused across the micro-batches of a stream)."""
        use_job_conf(spark)
        self.spark = spark
        self.root = root
        self.t = Tables(spark, root)
        self.as_of = as_of
        self.milestones = milestones
        self.orders = orders

    # landed current tables -------------------------------------------------------------
    @cached_property
    def headers(self) -> DataFrame:
        """Current headers, landed from only the columns the model reads."""
        return L.land_order_headers(self.t.order_headers.select(*HEADER_COLUMNS))[0]

    @cached_property
    def lines(self) -> DataFrame:
        """Current lines. The records are hash-partitioned by order first, so landing (keyed by
        order and line) and the per-order backorder aggregate share one shuffle."""
        raw = self.t.order_lines.select(*LINE_COLUMNS).repartition(*FU.ORDER_KEYS)
        return L.land_order_lines(raw)[0]

    @cached_property
    def picking(self) -> DataFrame:
        """Orders with a pick header of the picking company in their own branch's warehouse.

        Company and warehouse are key parts of a pick header, so whether such a current header
        exists does not depend on which record of it is the latest: the change records answer it
        with one distinct, without landing them first.
        """
        return FT.picked_orders(self.t.pick_headers.filter(
            F.col("branch_id").isNotNull() & F.col("order_id").isNotNull()))

    @cached_property
    def routes(self) -> DataFrame:
        """Current route lookup; Spark broadcasts it while it is below its size threshold."""
        raw = self.t.ship_routes
        return L.load_routes(raw)[0]

    @cached_property
    def rules(self) -> DataFrame:
        """Current limits per order type; broadcast by Spark like the routes."""
        raw = self.t.sla_rules
        return L.current_rules(raw)

    @cached_property
    def events(self) -> DataFrame:
        return FU.with_event_ts(self.t.order_events)

    # model steps -----------------------------------------------------------------------
    @cached_property
    def classified(self) -> DataFrame:
        return FU.classify_orders(self.headers, self.routes)

    @cached_property
    def effective(self) -> DataFrame:
        if self.orders is not None:
            return self.orders
        return FU.effective_order_types(self.classified, self.lines)

    @cached_property
    def lifecycle(self) -> DataFrame:
        orders = self.effective.withColumn("order_type", F.col("effective_order_type"))
        if self.milestones is not None:
            return FU.lifecycle_from_milestones(orders, self.milestones)
        return FU.order_lifecycle(orders, self.events)

    @cached_property
    def evaluation(self) -> DataFrame:
        return FU.sla_evaluation(self.lifecycle, self.rules)

    @cached_property
    def report(self) -> DataFrame:
        return B.breach_report(self.evaluation, self.as_of)

    @cached_property
    def rollup(self) -> DataFrame:
        return B.breach_rollup(self.report)

    @cached_property
    def durations(self) -> DataFrame:
        return B.order_sla_durations(self.evaluation)

    @cached_property
    def static_limits(self) -> DataFrame:
        return FU.static_limits(self.classified, self.rules)

    @cached_property
    def fulfilment_core(self) -> DataFrame:
        return FT.fulfilment_core(self.classified, self.lines, self.picking, self.events, self.rules)
