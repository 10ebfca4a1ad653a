"""Declared schemas of the landed tables and of the JSON messages on the shop topics.

Tables are always read with these schemas, never inferred, so a new or missing column in a
landed file is a visible change rather than a silent one.
"""

from __future__ import annotations

from pyspark.sql import types as T

_I, _L, _S, _TS = T.IntegerType(), T.LongType(), T.StringType(), T.TimestampType()
_D = T.DateType()
_B = T.BooleanType()
_MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


KAFKA_META = (("kafka_partition", _I), ("kafka_offset", _L), ("received_at", _TS))

ORDER_HEADERS = _struct(
    ("branch_id", _I), ("order_id", _L), ("customer_no", _L), ("type_code", _I),
    ("record_status", _I), ("order_date_packed", _I), ("ship_method", _S), ("po_number", _S),
    ("change_op", _S), ("journal_seq", _L), *KAFKA_META)

ORDER_LINES = _struct(
    ("branch_id", _I), ("order_id", _L), ("line_no", _I), ("record_status", _I),
    ("exchange_flag", _S), ("backorder_qty", _I), ("item_no", _S), ("qty_ordered", _I),
    ("journal_seq", _L), *KAFKA_META)

PICK_HEADERS = _struct(
    ("company", _I), ("warehouse", _I), ("branch_id", _I), ("order_id", _L), ("picker", _S),
    ("printed_at", _TS), *KAFKA_META)

ORDER_EVENTS = _struct(
    ("branch_id", _I), ("order_id", _L), ("order_date", _D), ("event_code", _S),
    ("event_date", _S), ("event_time", _S), ("event_user", _S), ("source_system", _S),
    *KAFKA_META)

SHIP_ROUTES = _struct(
    ("route_id", _L), ("branch_id", _I), ("ship_method", _S), ("route_type", _S),
    ("route_name", _S), ("change_seq", _L))

SLA_RULES = _struct(
    ("order_type", _S), ("pick_sla_minutes", _I), ("stage_sla_minutes", _I),
    ("stage_complete_sla_minutes", _I), ("pack_sla_minutes", _I), ("ship_sla_minutes", _I),
    ("rules", _S), ("updated_at", _TS))

STAGE_HISTORY = _struct(
    ("history_id", _L), ("order_id", _L), ("line_id", _L), ("order_type_id", _I),
    ("order_type", _S), ("stage", _S), ("entered_ts", _TS), ("completed_ts", _TS),
    ("duration_seconds", _L), ("sla_target_minutes", _I), ("sla_met", _B))

SHOP_CUSTOMERS = _struct(
    ("customer_id", _S), ("name", _S), ("email", _S), ("phone", _S), ("street", _S),
    ("city", _S), ("state", _S), ("zip_code", _S), ("country", _S), ("created_at", _TS))

SHOP_ORDERS = _struct(
    ("order_id", _S), ("customer_id", _S), ("total_amount", _MONEY), ("status", _S),
    ("order_date", _TS))

SHOP_ORDER_ITEMS = _struct(
    ("order_id", _S), ("item_pos", _I), ("product_id", _S), ("product_name", _S),
    ("price", _MONEY), ("quantity", _I))

SHOP_PAYMENTS = _struct(
    ("payment_id", _S), ("order_id", _S), ("customer_id", _S), ("payment_method", _S),
    ("status", _S), ("card_type", _S), ("last_4_digits", _S), ("amount", _MONEY),
    ("transaction_date", _TS))

TOPIC_MESSAGES = _struct(
    ("topic", _S), ("kafka_partition", _I), ("kafka_offset", _L), ("kafka_ts", _TS),
    ("msg_key", _S), ("msg_value", _S))

TABLES: dict[str, T.StructType] = {
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "pick_headers": PICK_HEADERS,
    "order_events": ORDER_EVENTS,
    "ship_routes": SHIP_ROUTES,
    "sla_rules": SLA_RULES,
    "stage_history": STAGE_HISTORY,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "shop_order_items": SHOP_ORDER_ITEMS,
    "shop_payments": SHOP_PAYMENTS,
    "topic_messages": TOPIC_MESSAGES,
}

# JSON message bodies. Numbers that carry money or counts are read as strings first so that a
# value such as "12.50" or a stray text can be told apart from a JSON number when needed.
CUSTOMER_MESSAGE = T.StructType([
    T.StructField("customerId", _S), T.StructField("name", _S), T.StructField("email", _S),
    T.StructField("phone", _S),
    T.StructField("address", _struct(("street", _S), ("city", _S), ("state", _S),
                                     ("zipCode", _S), ("country", _S))),
    T.StructField("createdAt", _S),
])

ORDER_ITEM_MESSAGE = _struct(("productId", _S), ("productName", _S), ("price", _S),
                             ("quantity", _S))

ORDER_MESSAGE = T.StructType([
    T.StructField("orderId", _S), T.StructField("customerId", _S),
    T.StructField("items", T.ArrayType(ORDER_ITEM_MESSAGE)),
    T.StructField("totalAmount", _S), T.StructField("status", _S),
    T.StructField("orderDate", _S),
])

PAYMENT_MESSAGE = T.StructType([
    T.StructField("paymentId", _S), T.StructField("orderId", _S),
    T.StructField("customerId", _S), T.StructField("amount", _S),
    T.StructField("paymentMethod", _S), T.StructField("status", _S),
    T.StructField("transactionDate", _S),
    T.StructField("cardDetails", _struct(("last4Digits", _S), ("cardType", _S))),
])

METRIC_MESSAGE = _struct(("timestamp", _S), ("metric", _S), ("value", _S), ("region", _S),
                         ("instance", _S))

# The id field each shop topic must carry for a message to be usable.
TOPIC_ID_FIELD = {
    "customers": "customerId",
    "orders": "orderId",
    "payments": "paymentId",
    "executive_metrics": "metric",
}
