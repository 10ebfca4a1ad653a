"""Reference SQL (DuckDB dialect) for the upkeep jobs."""

from orderflow.plans.fulfilment_sql import MODEL_CTES, REPORT_CTES, _EVENT_TS


def _nn(table: str, label: str, keys: list[str]) -> str:
    cond = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"SELECT '{label}' AS table_name, 'not_null' AS rule, count(*) FILTER (WHERE {cond}) AS row_count FROM {table}"


def _uq(table: str, label: str, keys: list[str]) -> str:
    cond = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (f"SELECT '{label}', 'unique', coalesce(sum(n - 1), 0) FROM "
            f"(SELECT count(*) AS n FROM {table} WHERE {cond} GROUP BY {', '.join(keys)})")


def _pa(table: str, label: str, fk: str, parent: str, pk: str) -> str:
    return (f"SELECT '{label}', 'parent', count(*) FROM {table} c WHERE c.{fk} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk})")


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL ".join([
    _nn("shop_customers", "customers", ["customer_id"]), _uq("shop_customers", "customers", ["customer_id"]),
    _nn("shop_orders", "orders", ["order_id", "order_date"]), _uq("shop_orders", "orders", ["order_id", "order_date"]),
    _pa("shop_orders", "orders", "customer_id", "shop_customers", "customer_id"),
    _nn("shop_order_items", "items", ["order_id", "item_pos"]), _uq("shop_order_items", "items", ["order_id", "item_pos"]),
    _pa("shop_order_items", "items", "order_id", "shop_orders", "order_id"),
    _nn("shop_payments", "payments", ["payment_id", "transaction_date"]),
    _uq("shop_payments", "payments", ["payment_id", "transaction_date"]),
    _pa("shop_payments", "payments", "order_id", "shop_orders", "order_id"),
])


def _del(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, count(*) AS rows_before, count(d.order_id) AS rows_deleted, "
            f"count(*) - count(d.order_id) AS rows_after FROM {table} t LEFT JOIN doomed d "
            f"ON d.branch_id = t.branch_id AND d.order_id = t.order_id")


DELETE_ORDERS_CASCADE_SQL = ("WITH" + MODEL_CTES + ",\ndoomed AS (SELECT DISTINCT branch_id, order_id FROM hdr "
                             "WHERE record_status IN (0, 9))\n"
                             + "\nUNION ALL ".join(_del(t) for t in ("order_headers", "order_lines",
                                                                    "pick_headers", "order_events")))

WRITE_PARTITIONED_EVENTS_SQL = (f"SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(event_ts) / 86400000000) AS INTEGER)) AS event_day, "
                                f"count(*) AS row_count FROM (SELECT {_EVENT_TS} AS event_ts FROM order_events) GROUP BY ALL")

CONFORM_TO_MANIFEST_SQL = """SELECT branch_id, order_id, customer_no, type_code, record_status, order_date_packed,
  ship_method, po_number, change_op, journal_seq, CAST(NULL AS VARCHAR) AS event_type, kafka_partition, kafka_offset,
  received_at FROM order_headers"""

FILTER_REPORT_SQL = "SELECT * FROM shop_orders"

BREACH_ROLLUP_TABLES_SQL = "WITH" + REPORT_CTES + """
SELECT CASE stage WHEN 'pick' THEN 'sla_pick_status_5min_mv' WHEN 'stage_started' THEN 'sla_stage_started_status_5min_mv'
                  WHEN 'stage_complete' THEN 'sla_stage_status_5min_mv' ELSE 'sla_ship_status_5min_mv' END AS table_name,
       bucket, order_type, breach_scope, sla_status, count(*) AS order_count
FROM stg GROUP BY ALL"""

LANDING_AUDIT_SQL = """WITH landed AS (
  SELECT 'order_headers' AS source, kafka_partition, kafka_offset, received_at AS arrived FROM order_headers
  UNION ALL SELECT 'order_lines', kafka_partition, kafka_offset, received_at FROM order_lines
  UNION ALL SELECT 'pick_headers', kafka_partition, kafka_offset, received_at FROM pick_headers
  UNION ALL SELECT 'order_events', kafka_partition, kafka_offset, received_at FROM order_events
  UNION ALL SELECT topic, kafka_partition, kafka_offset, kafka_ts FROM topic_messages),
steps AS (SELECT *, kafka_offset - lag(kafka_offset) OVER (PARTITION BY source, kafka_partition ORDER BY kafka_offset) - 1 AS gap FROM landed)
SELECT source, kafka_partition, count(*) AS row_count, count(DISTINCT kafka_offset) AS message_count,
  count(*) - count(DISTINCT kafka_offset) AS redelivered_count, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
  max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing_count,
  greatest(coalesce(max(gap), 0), 0) AS largest_gap, max(arrived) AS last_arrival
FROM steps GROUP BY source, kafka_partition"""
