"""Warehouse fulfilment model: classify orders, detect backorders, pivot the event log into
milestones and attach time limits.

Every step is keyed on (branch_id, order_id). Lines and events are reduced to one row per order
*before* they meet the headers, so the joins never fan out and all three inputs shuffle once on
the same key; Spark then joins the co-partitioned sides without another exchange. The route and
rule lookups are tiny, fixed-size dimensions that Spark broadcasts by size; keying on order (never
on branch or customer alone) keeps the hot branch and the key account spread over all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.times import decode_packed_date, event_timestamp, utc_hour

ORDER_KEYS = ["branch_id", "order_id"]
INACTIVE_STATUSES = (0, 9)
WAREHOUSE_TYPE_CODE = 3

# Event codes of the six milestones.
CREATED_CODES = ("CRT", "Q2O")
PICK_START_CODES = ("RLS",)
PICK_COMPLETE_CODES = ("PCK",)
STAGE_START_CODES = ("OSC",)
STAGE_COMPLETE_CODES = ("SPK",)
SHIPPED_CODES = ("SVC", "SHV")

MILESTONES = (
    ("created_ts", CREATED_CODES),
    ("pick_start_ts", PICK_START_CODES),
    ("pick_complete_ts", PICK_COMPLETE_CODES),
    ("stage_start_ts", STAGE_START_CODES),
    ("stage_complete_ts", STAGE_COMPLETE_CODES),
    ("ship_ts", SHIPPED_CODES),
)

LIMIT_COLUMNS = ("pick_sla_minutes", "stage_sla_minutes", "stage_complete_sla_minutes",
                 "pack_sla_minutes", "ship_sla_minutes")
# Keys of the hour-of-day rule document and the limit each one overrides.
RULE_KEYS = (("pick", "pick_sla_minutes"), ("stage", "stage_sla_minutes"),
             ("stage_complete", "stage_complete_sla_minutes"), ("pack", "pack_sla_minutes"),
             ("ship", "ship_sla_minutes"))
RULE_SCHEMA = T.StructType([
    T.StructField("order_time_before_hour", T.IntegerType()),
    T.StructField("then", T.MapType(T.StringType(), T.IntegerType())),
    T.StructField("else", T.MapType(T.StringType(), T.IntegerType())),
])

BACKORDER_TYPE = "BO"


@dataclass(frozen=True)
class Classification:
    """Order-type labels, first match wins. The key account is recognised by the last ten
    digits of the customer number."""
    key_account_suffix: int = 64356
    key_account_modulus: int = 10 ** 10
    key_account: str = "KeyAccount"
    route_labels: tuple = (("C", "StoreFulfillment"), ("H", "HotShot"), ("T", "Transfer"),
                           ("R", "Route"))
    no_route: str = "Ecommerce"
    fallback: str = "Regular"


DEFAULT_CLASSIFICATION = Classification()


def with_event_ts(events: DataFrame) -> DataFrame:
    """Add the derived ``event_ts`` to the event log (all source columns pass through)."""
    return events.withColumn("event_ts", event_timestamp("event_date", "event_time"))


def is_active() -> Column:
    """Whether a header is a warehouse order (type code 3) whose record status is set and not 0 or 9."""
    return ((F.col("type_code") == WAREHOUSE_TYPE_CODE) & F.col("record_status").isNotNull()
            & ~F.col("record_status").isin(*INACTIVE_STATUSES))


def active_orders(headers: DataFrame) -> DataFrame:
    """The headers that ``is_active`` holds for."""
    return headers.filter(is_active())


def _trim_blank(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t != "", t)


def base_order_type(customer_no: Column, route_type: Column,
                    rules: Classification = DEFAULT_CLASSIFICATION) -> Column:
    """Order type label, first match: key account, route type label, no route, fallback."""
    expr = F.when((customer_no % rules.key_account_modulus) == rules.key_account_suffix,
                  F.lit(rules.key_account))
    for code, label in rules.route_labels:
        expr = expr.when(route_type == code, F.lit(label))
    return expr.when(route_type.isNull(), F.lit(rules.no_route)).otherwise(F.lit(rules.fallback))


def with_order_types(headers: DataFrame, routes: DataFrame,
                     rules: Classification = DEFAULT_CLASSIFICATION) -> DataFrame:
    """Headers, active or not, with all their columns, their route and their base order type."""
    h = headers.withColumn("ship_method", _trim_blank(F.col("ship_method")))
    r = routes.select("branch_id", "ship_method", "route_type", "route_name")
    return h.join(r, ["branch_id", "ship_method"], "left").withColumn(
        "base_order_type", base_order_type(F.col("customer_no"), F.col("route_type"), rules))


def classify_orders(headers: DataFrame, routes: DataFrame,
                    rules: Classification = DEFAULT_CLASSIFICATION) -> DataFrame:
    """Active current headers with their route and base order type.

    ``headers`` are current rows (one per order); ``routes`` the current route lookup.
    """
    return with_order_types(active_orders(headers), routes, rules).select(
        "branch_id", "order_id", "customer_no", "ship_method", "order_date_packed",
        "type_code", "record_status", "route_type", "route_name", "base_order_type")


def valid_lines(lines: DataFrame, keep_null_exchange: bool = True) -> DataFrame:
    """Lines whose status is set and not 0 or 9 and whose exchange flag is not ``D`` or ``J``.

    A single-blank flag is valid. A null flag is valid unless ``keep_null_exchange`` is False.
    """
    flag = F.col("exchange_flag")
    flag_ok = flag.isNull() | ~flag.isin("D", "J") if keep_null_exchange \
        else flag.isNotNull() & ~flag.isin("D", "J")
    return lines.filter(F.col("record_status").isNotNull()
                        & ~F.col("record_status").isin(*INACTIVE_STATUSES) & flag_ok)


def backorder_status(lines: DataFrame, keep_null_exchange: bool = True) -> DataFrame:
    """Per order over valid lines: whether any backorder quantity is positive, and the total."""
    return valid_lines(lines, keep_null_exchange).groupBy(*ORDER_KEYS).agg(
        F.coalesce(F.bool_or(F.col("backorder_qty") > 0), F.lit(False)).alias("has_backorder"),
        F.sum("backorder_qty").alias("total_backorder_qty"))


def effective_order_types(classified: DataFrame, lines: DataFrame) -> DataFrame:
    """Classified orders with backorder flags; a backorder overrides the type with ``BO``."""
    bo = backorder_status(lines)
    j = classified.join(bo, ORDER_KEYS, "left")
    has = F.coalesce(F.col("has_backorder"), F.lit(False))
    return j.withColumns({"has_backorder": has,
                          "effective_order_type": F.when(has, F.lit(BACKORDER_TYPE)).otherwise(F.col("base_order_type"))})


def _code_in(codes) -> Column:
    return F.col("event_code").isin(*codes)


def milestone_times(events: DataFrame, pick=F.min) -> DataFrame:
    """Per order, the earliest (or with ``pick=F.max`` the latest) time of each milestone.

    ``events`` must carry ``event_ts``; events with a null time are ignored. Also returns
    ``any_event_ts``, the earliest event of any code, used as the created fallback. An order without
    any usable time has nulls only. (A filter on the time would make Spark parse it twice.)
    """
    aggs = [pick(F.when(_code_in(codes), F.col("event_ts"))).alias(name) for name, codes in MILESTONES]
    return events.groupBy(*ORDER_KEYS).agg(*aggs, F.min("event_ts").alias("any_event_ts"))


def order_lifecycle(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders joined to their earliest milestones; created falls back to the earliest event.

    Orders without events stay, with null milestones.
    """
    return lifecycle_from_milestones(orders, milestone_times(events))


def lifecycle_from_milestones(orders: DataFrame, milestones: DataFrame) -> DataFrame:
    """Orders joined to per-order milestone rows (as made by ``milestone_times``)."""
    j = orders.join(milestones, ORDER_KEYS, "left")
    cols = [F.coalesce(F.col("created_ts"), F.col("any_event_ts")).alias("created_ts") if c == "created_ts" else F.col(c)
            for c in j.columns if c != "any_event_ts"]
    return j.select(*cols)


def fold_milestones(partials: DataFrame) -> DataFrame:
    """Merge per-order milestone rows from several batches: each milestone is a minimum."""
    names = [name for name, _ in MILESTONES] + ["any_event_ts"]
    return partials.groupBy(*ORDER_KEYS).agg(*[F.min(c).alias(c) for c in names])


def workflow_status(has_backorder: Column | None = None, prefix: str = "", names=None) -> Column:
    """Furthest workflow step reached: Ship, StageC, StageS, PickC, PickS, then BO, else ' '."""
    n = names or {"ship": "ship_ts", "stage_complete": "stage_complete_ts",
                  "stage_start": "stage_start_ts", "pick_complete": "pick_complete_ts",
                  "pick_start": "pick_start_ts"}
    expr = (F.when(F.col(prefix + n["ship"]).isNotNull(), F.lit("Ship"))
            .when(F.col(prefix + n["stage_complete"]).isNotNull(), F.lit("StageC"))
            .when(F.col(prefix + n["stage_start"]).isNotNull(), F.lit("StageS"))
            .when(F.col(prefix + n["pick_complete"]).isNotNull(), F.lit("PickC"))
            .when(F.col(prefix + n["pick_start"]).isNotNull(), F.lit("PickS")))
    if has_backorder is not None:
        expr = expr.when(has_backorder, F.lit(BACKORDER_TYPE))
    return expr.otherwise(F.lit(" "))


def apply_hour_rule(df: DataFrame, ts_col: str = "created_ts") -> DataFrame:
    """Override limits by the rule document: before its hour (UTC) the ``then`` keys apply,
    from that hour on the ``else`` keys. Keys absent from the chosen branch keep the stored value.
    """
    rule = F.from_json(F.col("rules"), RULE_SCHEMA)
    before = utc_hour(F.col(ts_col)) < rule["order_time_before_hour"]
    chosen = F.when(before, rule["then"]).otherwise(rule["else"])
    return df.withColumns({col: F.coalesce(F.when(F.col("rules").isNotNull(), chosen[key]), F.col(col))
                           for key, col in RULE_KEYS})


def sla_evaluation(lifecycle: DataFrame, rules: DataFrame) -> DataFrame:
    """Non-backordered orders with a created time, with their five limits after the hour rule.

    ``lifecycle`` carries ``order_type`` (the effective type); orders whose type has no current
    rule row are dropped (inner join).
    """
    lc = lifecycle.filter(F.col("created_ts").isNotNull() & (F.col("order_type") != BACKORDER_TYPE))
    r = rules.select("order_type", *LIMIT_COLUMNS, "rules")
    return apply_hour_rule(lc.join(r, "order_type", "inner")).drop("rules")


def static_limits(classified: DataFrame, rules: DataFrame) -> DataFrame:
    """Limits of the base order type as stored, ignoring the hour rule; null if no rule row."""
    r = rules.select(F.col("order_type").alias("base_order_type"), *LIMIT_COLUMNS)
    return classified.join(r, "base_order_type", "left")


def order_dates(headers: DataFrame) -> DataFrame:
    """Headers with their packed MMDDYYYY order date decoded."""
    return headers.select("branch_id", "order_id", "order_date_packed",
                          decode_packed_date("order_date_packed").alias("order_date"))
