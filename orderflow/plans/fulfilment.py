"""Fulfilment jobs: landing, the order model, limits and breach reports.

Every job takes ``(spark, root)``, ``root`` being a folder of ``<table>.parquet`` files, plus
keyword parameters with the dashboard defaults, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.times import plus_minutes
from orderflow.operators import alerts as AL
from orderflow.operators import audit as AU
from orderflow.operators import branches as BR
from orderflow.operators import breaches as B
from orderflow.operators import fulfilment as FU
from orderflow.operators import fulfilment_table as FT
from orderflow.operators import header_history as HH
from orderflow.operators import landing as L
from orderflow.operators.snapshots import Store
from orderflow.plans.model import DEFAULT_AS_OF, FulfilmentModel
from orderflow.sources.tables import Tables
from orderflow.session import new_run_dir, use_job_conf

EVALUATION_COLUMNS = ["branch_id", "order_id", "order_type", "ship_method", "route_type",
                      "created_ts", "pick_start_ts", "pick_complete_ts", "stage_start_ts",
                      "stage_complete_ts", "ship_ts", *FU.LIMIT_COLUMNS]


def _tables(spark: SparkSession, root: str) -> Tables:
    use_job_conf(spark)
    return Tables(spark, root)


# landing ---------------------------------------------------------------------------------
def land_order_headers(spark: SparkSession, root: str) -> DataFrame:
    """Current order headers: the latest change record per (branch, order) replaces the row."""
    return L.land_order_headers(_tables(spark, root).order_headers)[0]


def order_header_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Header change records lacking a key part, with their partition, offset and reason."""
    return L.land_order_headers(_tables(spark, root).order_headers)[1]


def land_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current order lines: the latest change record per (branch, order, line)."""
    return L.land_order_lines(_tables(spark, root).order_lines)[0]


def land_pick_headers(spark: SparkSession, root: str) -> DataFrame:
    """Current pick headers keyed by company, warehouse, branch, order and picker."""
    return L.land_pick_headers(_tables(spark, root).pick_headers)[0]


def order_header_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each order header and when it was valid, kept in the store at ``out_dir``."""
    headers = _tables(spark, root).order_headers
    return HH.add_headers(Store(spark, out_dir or new_run_dir(spark, "header-history")), headers)


def load_ship_routes(spark: SparkSession, root: str) -> DataFrame:
    """Route lookup: trimmed codes, blanks as nulls, last revision per branch and ship method."""
    return L.load_routes(_tables(spark, root).ship_routes)[0]


def ship_route_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Number of route rows left out for a missing branch or ship method."""
    return L.load_routes(_tables(spark, root).ship_routes)[1].agg(F.count(F.lit(1)).alias("bad_rows"))


def current_sla_rules(spark: SparkSession, root: str) -> DataFrame:
    """Latest revision of the time limits of each order type."""
    return L.current_rules(_tables(spark, root).sla_rules)


def decode_order_dates(spark: SparkSession, root: str) -> DataFrame:
    """Current headers with their packed MMDDYYYY date decoded."""
    return FU.order_dates(FulfilmentModel(spark, root).headers)


def route_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Ship methods and distinct branches per route type of the route lookup."""
    routes = FulfilmentModel(spark, root).routes
    return (routes.groupBy("route_type")
            .agg(F.count(F.lit(1)).alias("method_count"), F.countDistinct("branch_id").alias("branch_count"))
            .orderBy(F.col("route_type").asc_nulls_last()))


# model -----------------------------------------------------------------------------------
def classify_orders(spark: SparkSession, root: str) -> DataFrame:
    """Active warehouse orders with their route and base order type."""
    return FulfilmentModel(spark, root).classified


def effective_order_types(spark: SparkSession, root: str) -> DataFrame:
    """Backorder flags per active order and the type after the backorder override."""
    return FulfilmentModel(spark, root).effective.select(
        "branch_id", "order_id", "base_order_type", "has_backorder",
        F.col("total_backorder_qty").cast("bigint").alias("total_backorder_qty"),
        "effective_order_type")


def order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Earliest time of six milestones per active order."""
    return FulfilmentModel(spark, root).lifecycle.select(
        "branch_id", "order_id", "order_type", "has_backorder",
        F.col("total_backorder_qty").cast("bigint").alias("total_backorder_qty"),
        "created_ts", "pick_start_ts", "pick_complete_ts", "stage_start_ts",
        "stage_complete_ts", "ship_ts")


def workflow_status(spark: SparkSession, root: str) -> DataFrame:
    """Furthest workflow step each active order has reached."""
    return FulfilmentModel(spark, root).lifecycle.select(
        "branch_id", "order_id", FU.workflow_status(F.col("has_backorder")).alias("status"))


def sla_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Non-backordered orders with a created time and their five limits after the hour rule."""
    return FulfilmentModel(spark, root).evaluation.select(*EVALUATION_COLUMNS)


def sla_deadlines(spark: SparkSession, root: str) -> DataFrame:
    """Pick, stage, pack and ship deadlines, each measured from the created time."""
    ev = FulfilmentModel(spark, root).evaluation
    return ev.select("branch_id", "order_id", "order_type", "created_ts",
                     plus_minutes("created_ts", F.col("pick_sla_minutes")).alias("pick_deadline"),
                     plus_minutes("created_ts", F.col("stage_sla_minutes")).alias("stage_deadline"),
                     plus_minutes("created_ts", F.col("pack_sla_minutes")).alias("pack_deadline"),
                     plus_minutes("created_ts", F.col("ship_sla_minutes")).alias("ship_deadline"))


def static_sla(spark: SparkSession, root: str) -> DataFrame:
    """Limits straight from the base order type, ignoring the hour rule and backorders."""
    return FulfilmentModel(spark, root).static_limits.select(
        "branch_id", "order_id", "base_order_type", *FU.LIMIT_COLUMNS)


def order_timeline(spark: SparkSession, root: str, branch_id: int = 350, order_id: int | None = None) -> DataFrame:
    """One order's events in time order (default: the smallest order id of the branch)."""
    ev = FU.with_event_ts(_tables(spark, root).order_events).filter(F.col("branch_id") == branch_id)
    if order_id is None:
        first = ev.agg(F.min("order_id").alias("order_id"))
        ev = ev.join(first, "order_id", "left_semi")
    else:
        ev = ev.filter(F.col("order_id") == order_id)
    return (ev.select("event_code", "event_ts", "event_user", "kafka_offset")
            .orderBy(F.col("event_ts").asc_nulls_last(), "kafka_offset"))


# breaches --------------------------------------------------------------------------------
def breach_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Orders with any realtime or historical breach of the four stages, tagged by scope."""
    return FulfilmentModel(spark, root, as_of).report


def breach_rollup(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Breach counts per 5-minute bucket of created time, stage, type, scope and state."""
    return FulfilmentModel(spark, root, as_of).rollup


def breach_trend(spark: SparkSession, root: str, stage: str = "pick", scopes=None, order_types=None,
                 start=None, end=None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One stage's breach counts over time, filtered by scopes, types and a half-open range."""
    return B.breach_trend(FulfilmentModel(spark, root, as_of).rollup, stage, scopes, order_types, start, end)


def breach_summary(spark: SparkSession, root: str, scopes=(B.REALTIME, B.HISTORICAL),
                   order_types=None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Delayed and slow stage counts per stage, order type and state over chosen scopes."""
    return B.breach_summary(FulfilmentModel(spark, root, as_of).report, scopes, order_types)


def live_delayed_count(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, order_types=None) -> DataFrame:
    """Orders with an open stage strictly over its limit."""
    return B.live_delayed_count(FulfilmentModel(spark, root, as_of).evaluation, as_of, order_types)


def live_slow_count(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, order_types=None) -> DataFrame:
    """Orders with an open stage between 80 % and 100 % of its limit."""
    return B.live_slow_count(FulfilmentModel(spark, root, as_of).evaluation, as_of, order_types)


def live_breach_table(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, order_types=None) -> DataFrame:
    """Open stages at or above 80 % of their limit, most urgent first."""
    return B.live_breach_table(FulfilmentModel(spark, root, as_of).evaluation, as_of, order_types)


def order_sla_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per order: whole minutes per stage, cycle time, stage statuses and current status."""
    return FulfilmentModel(spark, root).durations


def pick_status_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Orders per 5-minute bucket of order time, order type and pick status."""
    return B.pick_status_rollup(FulfilmentModel(spark, root).durations)


def order_sla_trend(spark: SparkSession, root: str, order_types=None, pick_status=None,
                    start=None, end=None) -> DataFrame:
    """Per-order statuses in time order for chosen types, pick status and range."""
    return B.order_sla_trend(FulfilmentModel(spark, root).durations, order_types, pick_status, start, end)


def order_sla_details(spark: SparkSession, root: str, order_types=None, pick_status=None,
                      start=None, end=None, n: int = 500) -> DataFrame:
    """The newest orders (500 by default) with their stage durations."""
    return B.order_sla_details(FulfilmentModel(spark, root).durations, order_types, pick_status, start, end, n)


def sla_alert_log(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """When each order stage passed 80 and 100 percent of its limit, whether or not it has finished since."""
    return AL.alert_log(FulfilmentModel(spark, root, as_of).evaluation, as_of)


def stage_backlog(spark: SparkSession, root: str, first: str = "2026-03-01 00:00:00", last: str = DEFAULT_AS_OF) -> DataFrame:
    """Orders waiting in each stage at every full hour between two times, with the slow and delayed ones among them."""
    return AL.stage_backlog(FulfilmentModel(spark, root).evaluation, first, last)


def sla_rule_impact(spark: SparkSession, root: str, proposed: DataFrame | None = None) -> DataFrame:
    """How many shipped orders other limits would have made late; by default the first revision of each type's limits."""
    m = FulfilmentModel(spark, root)
    return AL.rule_impact(m.evaluation, L.first_rules(m.t.sla_rules) if proposed is None else proposed)


def order_date_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Active orders with events under another order date, and the milestones the snapshot misses for it."""
    m = FulfilmentModel(spark, root)
    return AU.order_date_mismatches(m.classified, m.t.order_events)


def branch_daily_scorecard(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Orders, backorders, shipped and punctual orders and their times per branch and day, written to the store at ``out_dir``."""
    m = FulfilmentModel(spark, root)
    change = Store(spark, out_dir or new_run_dir(spark, "scorecard")).change()
    change.replace("branch_daily_scorecard", BR.daily_scorecard(m.lifecycle, m.rules))
    return change.store.read("branch_daily_scorecard", change.publish())


def shipment_forecast(spark: SparkSession, root: str, cutoff: str = "2026-03-22 00:00:00") -> DataFrame:
    """When orders picked from ``cutoff`` on will ship and by when they can be promised, from earlier orders."""
    return BR.shipment_forecast(FulfilmentModel(spark, root).evaluation, cutoff)


# fulfilment table ------------------------------------------------------------------------
def fulfilment_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Picked active orders: type, workflow status, static ship limit and nine milestone times
    from the latest events matching the header's order date."""
    return FT.fulfilment_snapshot(FulfilmentModel(spark, root).fulfilment_core)


def fulfilment_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The fulfilment metrics table: snapshot grain on arrival times, pick-breach flag and
    the latest header offset and arrival."""
    m = FulfilmentModel(spark, root)
    return FT.fulfilment_metrics(m.fulfilment_core, m.t.order_headers)
