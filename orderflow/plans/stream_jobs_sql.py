"""Reference SQL (DuckDB dialect) for what the stream jobs hold once all input is read."""

from orderflow.plans.fulfilment_sql import CORE_CTES, PICK_STATUS_ROLLUP_SQL, REPORT_CTES, _EVENT_TS, _FMT
from orderflow.plans.ingest_sql import (_NUM, _ORDERS, DEAD_LETTER_MESSAGES_SQL, EXPLODE_ORDER_ITEMS_SQL,
                                        LAND_SHOP_CUSTOMERS_SQL, LAND_SHOP_ORDERS_SQL, LAND_SHOP_PAYMENTS_SQL)

APPEND_ORDER_EVENTS_SQL = f"SELECT *, {_EVENT_TS} AS event_ts FROM order_events"

RUNNING_REVENUE_STREAM_SQL = f"""WITH {_ORDERS},
amt AS (
  SELECT kafka_partition, kafka_offset, customer_id,
         CAST(round(try_cast(json_extract_string(msg_value, '$.totalAmount') AS DECIMAL(38,10)), 2) * 100 AS BIGINT) AS cents
  FROM od WHERE customer_id IS NOT NULL AND regexp_matches(json_extract_string(msg_value, '$.totalAmount'), {_NUM}))
SELECT kafka_partition, kafka_offset, customer_id,
  CAST(CAST(sum(cents) OVER (PARTITION BY customer_id ORDER BY kafka_partition, kafka_offset
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,0)) / 100 AS DECIMAL(20,2)) AS total_revenue
FROM amt WHERE cents IS NOT NULL"""


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


def _dead(topic: str) -> str:
    return f"(SELECT count(*) FROM ({DEAD_LETTER_MESSAGES_SQL}) WHERE topic = '{topic}')"


COMMERCE_INGEST_STREAM_SQL = f"""SELECT 'shop_customers' AS table_name, {_count(LAND_SHOP_CUSTOMERS_SQL)} AS row_count,
  {_dead('customers')} AS skipped
UNION ALL SELECT 'shop_orders', {_count(LAND_SHOP_ORDERS_SQL)}, {_dead('orders')}
UNION ALL SELECT 'shop_order_items', {_count(EXPLODE_ORDER_ITEMS_SQL)}, 0
UNION ALL SELECT 'shop_payments', {_count(LAND_SHOP_PAYMENTS_SQL)}, {_dead('payments')}"""

CONTINUOUS_PICK_STATUS_SQL = PICK_STATUS_ROLLUP_SQL

LIVE_SLA_MONITOR_SQL = ("WITH" + REPORT_CTES + "\nSELECT branch_id, order_id, order_type, created_ts, pick_breach_state, "
                        "stage_started_breach_state, stage_complete_breach_state, ship_breach_state FROM rep "
                        "WHERE breach_scope = 'REALTIME'")

FULFILMENT_REFRESH_STREAM_SQL = "WITH" + CORE_CTES + f"""
SELECT branch_id, order_id, base_order_type AS order_type, CASE WHEN has_backorder THEN 'BO' ELSE ' ' END AS status,
  {_FMT.format(c='order_ts')} AS order_dt, pick_sla_minutes, stage_sla_minutes, stage_complete_sla_minutes,
  pack_sla_minutes, ship_sla_minutes
FROM core2"""
