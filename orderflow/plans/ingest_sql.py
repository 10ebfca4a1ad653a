"""Reference SQL (DuckDB dialect) for message decoding, metrics and the stage history."""

_VALID = "(msg_value IS NOT NULL AND json_valid(msg_value) AND try(json_type(msg_value)) = 'OBJECT')"
_NUM = r"'^\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*$'"


def _s(path: str) -> str:
    return f"json_extract_string(msg_value, '$.{path}')"


def _iso(path: str) -> str:
    return (f"CASE WHEN regexp_matches({_s(path)}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}') "
            f"THEN try_cast({_s(path)} AS TIMESTAMPTZ) END")


def _money(path: str) -> str:
    return f"CASE WHEN regexp_matches({_s(path)}, {_NUM}) THEN round(try_cast({_s(path)} AS DECIMAL(38,10)), 2) END"


DEAD_LETTER_MESSAGES_SQL = f"""SELECT * FROM (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, msg_key, msg_value,
    CASE WHEN msg_value IS NULL OR msg_value = '' THEN 'empty'
         WHEN NOT {_VALID} THEN 'malformed'
         WHEN (topic = 'customers' AND {_s('customerId')} IS NULL) OR (topic = 'orders' AND {_s('orderId')} IS NULL)
           OR (topic = 'payments' AND {_s('paymentId')} IS NULL)
           OR (topic = 'executive_metrics' AND {_s('metric')} IS NULL) THEN 'missing_id'
         WHEN topic IS NULL OR topic NOT IN ('customers', 'orders', 'payments', 'executive_metrics') THEN 'unknown_topic'
    END AS reason
  FROM topic_messages) WHERE reason IS NOT NULL"""

LAND_SHOP_CUSTOMERS_SQL = f"""WITH m AS (
  SELECT {_s('customerId')} AS customer_id, {_s('name')} AS name, {_s('email')} AS email, {_s('phone')} AS phone,
         {_s('address.street')} AS street, {_s('address.city')} AS city, {_s('address.state')} AS state,
         {_s('address.zipCode')} AS zip_code, {_s('address.country')} AS country, {_iso('createdAt')} AS created_at,
         row_number() OVER (PARTITION BY {_s('customerId')} ORDER BY kafka_partition, kafka_offset) AS rn_first,
         row_number() OVER (PARTITION BY {_s('customerId')} ORDER BY kafka_partition DESC, kafka_offset DESC) AS rn_last
  FROM topic_messages WHERE topic = 'customers' AND {_VALID} AND {_s('customerId')} IS NOT NULL)
SELECT f.customer_id, l.name, l.email, f.phone, f.street, f.city, f.state, f.zip_code, f.country, f.created_at
FROM m f JOIN m l ON l.customer_id = f.customer_id AND l.rn_last = 1 WHERE f.rn_first = 1"""

_ORDERS = f"""om AS (
  SELECT kafka_partition, kafka_offset, msg_value, {_s('orderId')} AS order_id, {_iso('orderDate')} AS order_date,
         {_s('customerId')} AS customer_id, {_money('totalAmount')} AS total_amount, {_s('status')} AS status
  FROM topic_messages WHERE topic = 'orders' AND {_VALID} AND {_s('orderId')} IS NOT NULL),
od AS (SELECT * FROM om WHERE order_date IS NOT NULL)"""

LAND_SHOP_ORDERS_SQL = f"""WITH {_ORDERS},
r AS (SELECT *, row_number() OVER (PARTITION BY order_id, order_date ORDER BY kafka_partition, kafka_offset) AS rn_first,
             row_number() OVER (PARTITION BY order_id, order_date ORDER BY kafka_partition DESC, kafka_offset DESC) AS rn_last
      FROM od)
SELECT f.order_id, f.customer_id, CAST(f.total_amount AS DECIMAL(10,2)) AS total_amount, l.status, f.order_date
FROM r f JOIN r l ON l.order_id = f.order_id AND l.order_date = f.order_date AND l.rn_last = 1 WHERE f.rn_first = 1"""

EXPLODE_ORDER_ITEMS_SQL = f"""WITH {_ORDERS},
first_msg AS (SELECT * FROM od QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY kafka_partition, kafka_offset) = 1),
it AS (SELECT order_id, unnest(range(CAST(json_array_length(json_extract(msg_value, '$.items')) AS BIGINT))) AS pos, msg_value
       FROM first_msg WHERE try(json_type(json_extract(msg_value, '$.items'))) = 'ARRAY')
SELECT order_id, CAST(pos AS INT) AS item_pos,
  json_extract_string(msg_value, '$.items[' || pos || '].productId') AS product_id,
  json_extract_string(msg_value, '$.items[' || pos || '].productName') AS product_name,
  CAST(CASE WHEN regexp_matches(json_extract_string(msg_value, '$.items[' || pos || '].price'), {_NUM})
       THEN round(try_cast(json_extract_string(msg_value, '$.items[' || pos || '].price') AS DECIMAL(38,10)), 2) END
       AS DECIMAL(10,2)) AS price,
  try_cast(json_extract_string(msg_value, '$.items[' || pos || '].quantity') AS INT) AS quantity
FROM it"""

ORDER_TOTALS_FROM_MESSAGES_SQL = f"""WITH {_ORDERS},
it AS (SELECT kafka_partition, kafka_offset, unnest(range(CAST(json_array_length(json_extract(msg_value, '$.items')) AS BIGINT))) AS pos, msg_value
       FROM od WHERE try(json_type(json_extract(msg_value, '$.items'))) = 'ARRAY'),
lines AS (SELECT kafka_partition, kafka_offset,
  CASE WHEN regexp_matches(json_extract_string(msg_value, '$.items[' || pos || '].price'), {_NUM})
       THEN try_cast(json_extract_string(msg_value, '$.items[' || pos || '].price') AS DECIMAL(20,6)) END *
  try_cast(json_extract_string(msg_value, '$.items[' || pos || '].quantity') AS DECIMAL(12,0)) AS amt FROM it),
tot AS (SELECT kafka_partition, kafka_offset,
  CASE WHEN count(*) FILTER (WHERE amt IS NULL) > 0 THEN NULL ELSE round(sum(amt), 2) END AS items_total
  FROM lines GROUP BY ALL)
SELECT o.kafka_partition, o.kafka_offset, o.order_id,
  CAST(CASE WHEN try(json_type(json_extract(o.msg_value, '$.items'))) = 'ARRAY' THEN coalesce(t.items_total, 0)
            ELSE 0 END AS DECIMAL(20,2)) AS items_total,
  CAST(o.total_amount AS DECIMAL(20,2)) AS stated_total,
  CAST(CASE WHEN try(json_type(json_extract(o.msg_value, '$.items'))) = 'ARRAY' THEN coalesce(t.items_total, 0)
            ELSE 0 END AS DECIMAL(20,2)) = CAST(o.total_amount AS DECIMAL(20,2)) AS matches
FROM od o LEFT JOIN tot t ON t.kafka_partition = o.kafka_partition AND t.kafka_offset = o.kafka_offset"""

LAND_SHOP_PAYMENTS_SQL = f"""WITH pm AS (
  SELECT kafka_partition, kafka_offset, {_s('paymentId')} AS payment_id, {_iso('transactionDate')} AS transaction_date,
         {_s('orderId')} AS order_id, {_s('customerId')} AS customer_id, {_s('paymentMethod')} AS payment_method,
         {_s('status')} AS status, {_s('cardDetails.cardType')} AS card_type,
         {_s('cardDetails.last4Digits')} AS last_4_digits, {_money('amount')} AS amount
  FROM topic_messages WHERE topic = 'payments' AND {_VALID} AND {_s('paymentId')} IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY payment_id, transaction_date ORDER BY kafka_partition, kafka_offset) AS rn_first,
             row_number() OVER (PARTITION BY payment_id, transaction_date ORDER BY kafka_partition DESC, kafka_offset DESC) AS rn_last
      FROM pm WHERE transaction_date IS NOT NULL)
SELECT f.payment_id, f.order_id, f.customer_id, f.payment_method, l.status, f.card_type, f.last_4_digits,
       CAST(f.amount AS DECIMAL(10,2)) AS amount, f.transaction_date
FROM r f JOIN r l ON l.payment_id = f.payment_id AND l.transaction_date = f.transaction_date AND l.rn_last = 1
WHERE f.rn_first = 1"""

_TS = _s('timestamp')
METRICS_CTE = f"""WITH raw AS (
  SELECT topic, kafka_ts, msg_key, msg_value, kafka_partition, kafka_offset, trim({_TS}) AS ts_text, {_s('metric')} AS metric, {_s('value')} AS value_text,
         {_s('region')} AS region, {_s('instance')} AS instance
  FROM topic_messages WHERE topic = 'executive_metrics' AND {_VALID}),
met AS (
  SELECT CASE WHEN regexp_matches(ts_text, '^\\d+(\\.\\d+)?$') THEN
           CASE WHEN CAST(ts_text AS DECIMAL(38,6)) >= 100000000000
                THEN make_timestamptz(CAST(CAST(ts_text AS DECIMAL(38,6)) * 1000 AS BIGINT))
                ELSE make_timestamptz(CAST(CAST(ts_text AS DECIMAL(38,6)) * 1000000 AS BIGINT)) END
         WHEN regexp_matches(ts_text, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}') THEN try_cast(ts_text AS TIMESTAMPTZ)
         END AS time,
         metric, CASE WHEN regexp_matches(value_text, {_NUM}) THEN try_cast(value_text AS DOUBLE) END AS value,
         region, instance, kafka_partition, kafka_offset, topic, kafka_ts, msg_key, msg_value
  FROM raw),
good AS (SELECT * FROM met WHERE time IS NOT NULL)
"""

INGEST_METRICS_SQL = METRICS_CTE + "SELECT time, metric, value, region, instance, kafka_partition, kafka_offset FROM good"
GAUGE_AVERAGE_SQL = METRICS_CTE + ("SELECT time, avg(value) AS avg_value, count(*) AS series_count FROM good "
                                   "WHERE metric = 'queue_depth' AND value IS NOT NULL GROUP BY time")
COUNTER_RATE_SQL = METRICS_CTE + """, c AS (
  SELECT metric, region, instance, time, value FROM good WHERE metric LIKE '%\\_total' ESCAPE '\\' AND value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY metric, region, instance, time ORDER BY kafka_offset DESC, kafka_partition DESC) = 1),
p AS (
  SELECT *, lag(time) OVER w AS prev_ts, lag(value) OVER w AS prev_value FROM c
  WINDOW w AS (PARTITION BY metric, region, instance ORDER BY time))
SELECT metric, region, instance, to_timestamp(epoch_us(time) // 60000000 * 60) AS window_start,
  sum(CASE WHEN value >= prev_value THEN value - prev_value ELSE value END) /
  sum((epoch_us(time) - epoch_us(prev_ts)) / 1000000.0) AS rate
FROM p WHERE prev_ts IS NOT NULL GROUP BY ALL"""
INSERT_NEW_METRIC_SAMPLES_SQL = METRICS_CTE + """SELECT time, metric, region, instance, value FROM good
QUALIFY row_number() OVER (PARTITION BY time, metric, region, instance ORDER BY kafka_partition, kafka_offset) = 1"""

GRADE_CTE = """WITH g AS (
  SELECT history_id, order_id, line_id, order_type, stage, entered_ts,
    CAST(round(CAST(duration_seconds AS DECIMAL(20,0)) / 60, 0) AS BIGINT) AS duration_minutes, sla_target_minutes,
    CASE WHEN duration_seconds IS NULL OR sla_target_minutes IS NULL THEN NULL
         WHEN duration_seconds >= CAST(sla_target_minutes AS BIGINT) * 60 THEN 'Delayed'
         WHEN duration_seconds * 4 > CAST(sla_target_minutes AS BIGINT) * 60 THEN 'Moving Slow' ELSE 'SLA Met' END AS sla_status,
    CAST(sla_target_minutes AS BIGINT) - CAST(round(CAST(duration_seconds AS DECIMAL(20,0)) / 60, 0) AS BIGINT) AS time_remaining,
    sla_met
  FROM stage_history),
ru AS (SELECT to_timestamp(epoch_us(entered_ts) // 300000000 * 300) AS bucket, order_type, stage, sla_status,
              count(*) AS row_count FROM g GROUP BY ALL)
"""
GRADE_STAGE_HISTORY_SQL = GRADE_CTE + "SELECT * FROM g"
SLA_STAGE_EVENTS_SQL = """SELECT history_id, order_id, line_id, order_type, stage, completed_ts AS event_time,
  duration_seconds, sla_target_minutes, NOT sla_met AS breach FROM stage_history WHERE completed_ts IS NOT NULL"""
STAGE_STATUS_ROLLUP_SQL = GRADE_CTE + "SELECT * FROM ru"
STAGE_STATUS_TREND_SQL = GRADE_CTE + ("SELECT bucket, sla_status, CAST(sum(row_count) AS BIGINT) AS row_count FROM ru "
                                      "WHERE stage = 'picked' GROUP BY ALL")
STAGE_COUNT_TREND_SQL = GRADE_CTE + ("SELECT bucket, CAST(sum(row_count) AS BIGINT) AS row_count FROM ru "
                                     "WHERE stage = 'picked' AND sla_status = 'Delayed' GROUP BY ALL")
STAGE_SUMMARY_AND_DETAILS_SQL = GRADE_CTE + """SELECT * FROM (
  SELECT 'summary' AS section, order_type, sla_status, count(*) AS row_count, CAST(NULL AS BIGINT) AS history_id,
         CAST(NULL AS BIGINT) AS order_id, CAST(NULL AS BIGINT) AS duration_minutes, CAST(NULL AS BIGINT) AS time_remaining
  FROM g WHERE stage = 'picked' GROUP BY ALL
  UNION ALL
  SELECT 'detail', order_type, sla_status, NULL, history_id, order_id, duration_minutes, time_remaining
  FROM g WHERE stage = 'picked')
ORDER BY CASE section WHEN 'summary' THEN 0 ELSE 1 END, order_type NULLS LAST,
  CASE sla_status WHEN 'Delayed' THEN 0 WHEN 'Moving Slow' THEN 1 WHEN 'SLA Met' THEN 2 ELSE 3 END,
  time_remaining NULLS LAST"""
STAGE_DRILLDOWN_SQL = GRADE_CTE + """SELECT history_id, order_id, line_id, order_type, entered_ts, duration_minutes,
  sla_target_minutes, time_remaining FROM g WHERE stage = 'picked' AND sla_status = 'Delayed'
ORDER BY entered_ts DESC, history_id DESC LIMIT 500"""
DISTINCT_FILTER_VALUES_SQL = """SELECT DISTINCT field, value FROM (
  SELECT 'order_status' AS field, status AS value FROM shop_orders
  UNION ALL SELECT 'payment_method', payment_method FROM shop_payments
  UNION ALL SELECT 'payment_status', status FROM shop_payments
  UNION ALL SELECT 'stage_order_type', order_type FROM stage_history
  UNION ALL SELECT 'stage', stage FROM stage_history) WHERE value IS NOT NULL
ORDER BY field, value COLLATE "binary" """
METRIC_DEAD_LETTERS_SQL = METRICS_CTE + """SELECT topic, kafka_partition, kafka_offset, kafka_ts, msg_key, msg_value,
  'bad_time' AS reason FROM met WHERE time IS NULL"""
