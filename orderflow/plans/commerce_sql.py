"""Reference SQL (DuckDB dialect) for the shop reports and the revenue history.

Means are computed from exact integer cents so that half-up rounding to 2 places cannot be
disturbed by binary floating point.
"""

from orderflow.plans.ingest_sql import LAND_SHOP_ORDERS_SQL, LAND_SHOP_PAYMENTS_SQL


def _mean_2dp(col: str, typ: str = "DECIMAL(14,2)") -> str:
    s = f"CAST(sum(CAST({col} * 100 AS HUGEINT)) AS HUGEINT)"
    n = f"count({col})"
    return (f"CAST(CASE WHEN {n} = 0 THEN NULL WHEN {s} >= 0 THEN CAST((2 * {s} + {n}) // (2 * {n}) AS DECIMAL(38,0)) "
            f"ELSE -CAST((2 * (-{s}) + {n}) // (2 * {n}) AS DECIMAL(38,0)) END * 0.01 AS {typ})")


def _day(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({col}) / 86400000000) AS INTEGER))"


TABLE_COUNTS_SQL = """SELECT (SELECT count(*) FROM shop_customers) AS customers,
  (SELECT count(*) FROM shop_orders) AS orders, (SELECT count(*) FROM shop_order_items) AS order_items,
  (SELECT count(*) FROM shop_payments) AS payments"""

COMPLETED_PAYMENT_STATS_SQL = f"""SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS total_amount,
  {_mean_2dp('amount')} AS avg_amount FROM shop_payments WHERE status = 'completed'"""

AVERAGE_ORDER_VALUE_SQL = f"SELECT coalesce({_mean_2dp('total_amount')}, 0) AS avg_order_value FROM shop_orders"

ORDER_COUNT_SQL = "SELECT count(*) AS order_count FROM shop_orders WHERE status LIKE '%'"

COMPLETION_RATIO_SQL = """SELECT CASE WHEN count(*) = 0 THEN NULL ELSE CAST(CAST(
  (2 * 10000 * count(*) FILTER (WHERE status = 'completed') + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01
  AS DECIMAL(5,2)) END AS completed_pct FROM shop_orders"""

ORDERS_BY_STATUS_SQL = "SELECT status, count(*) AS order_count FROM shop_orders GROUP BY status"
PAYMENTS_BY_METHOD_SQL = "SELECT payment_method, count(*) AS payment_count FROM shop_payments GROUP BY payment_method"
PAYMENTS_BY_STATUS_SQL = ("SELECT status, count(*) AS payment_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount "
                          "FROM shop_payments GROUP BY status")
DAILY_ORDERS_BY_STATUS_SQL = (f"SELECT {_day('order_date')} AS day, status, count(*) AS order_count FROM shop_orders "
                              "WHERE status LIKE '%' GROUP BY ALL")
DAILY_PAYMENT_REVENUE_SQL = (f"SELECT {_day('transaction_date')} AS day, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue "
                             "FROM shop_payments WHERE status = 'completed' GROUP BY ALL")


def _sum_over_count(col: str) -> str:
    s = f"CAST(coalesce(sum(CAST({col} * 100 AS HUGEINT)), 0) AS HUGEINT)"
    n = "count(*)"
    return (f"CAST(CASE WHEN {s} >= 0 THEN CAST((2 * {s} + {n}) // (2 * {n}) AS DECIMAL(38,0)) "
            f"ELSE -CAST((2 * (-{s}) + {n}) // (2 * {n}) AS DECIMAL(38,0)) END * 0.01 AS DECIMAL(14,2))")


DAILY_AVERAGE_ORDER_VALUE_SQL = (f"SELECT {_day('order_date')} AS day, count(*) AS order_count, "
                                 f"CASE WHEN count(total_amount) = 0 THEN NULL ELSE {_sum_over_count('total_amount')} END "
                                 "AS avg_order_value FROM shop_orders GROUP BY ALL")
ORDERS_VS_PAYMENTS_SQL = (f"SELECT 'orders' AS series, {_day('order_date')} AS day, count(*) AS row_count FROM shop_orders "
                          f"GROUP BY ALL UNION ALL SELECT 'payments', {_day('transaction_date')}, count(*) FROM shop_payments GROUP BY ALL")
_AS_OF = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"
ORDERS_PER_MINUTE_SQL = (f"SELECT to_timestamp(epoch_us(order_date) // 60000000 * 60) AS minute, count(*) AS order_count "
                         f"FROM shop_orders WHERE order_date >= {_AS_OF} - INTERVAL 1 HOUR AND order_date < {_AS_OF} GROUP BY ALL")
REVENUE_PER_MINUTE_SQL = (f"SELECT to_timestamp(epoch_us(transaction_date) // 60000000 * 60) AS minute, "
                          f"CAST(sum(amount) AS DECIMAL(20,2)) AS revenue FROM shop_payments WHERE status = 'completed' "
                          f"AND transaction_date >= {_AS_OF} - INTERVAL 1 HOUR AND transaction_date < {_AS_OF} GROUP BY ALL")
COMPLETED_ORDER_REVENUE_SQL = ("SELECT order_date, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue FROM shop_orders "
                               "WHERE status = 'completed' GROUP BY order_date")
TOP_SPENDERS_SQL = """SELECT c.name, CAST(sum(p.amount) AS DECIMAL(20,2)) AS total_spent, count(*) AS payment_count
FROM shop_payments p JOIN shop_customers c ON c.customer_id = p.customer_id WHERE p.status = 'completed'
GROUP BY c.name ORDER BY total_spent DESC NULLS LAST, c.name ASC NULLS LAST LIMIT 10"""
CUSTOMER_ORDER_TOTALS_SQL = """SELECT c.customer_id, c.name, count(o.order_date) AS order_count,
  CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS total_spent
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.name ORDER BY total_spent DESC NULLS LAST, c.customer_id ASC LIMIT 10"""
TOP_COUNTRIES_SQL = """SELECT c.country, count(*) AS order_count FROM shop_orders o JOIN shop_customers c
  ON c.customer_id = o.customer_id GROUP BY c.country ORDER BY order_count DESC, c.country ASC NULLS LAST LIMIT 10"""
TOP_CITIES_SQL = """SELECT c.city, count(o.order_date) AS order_count FROM shop_customers c LEFT JOIN shop_orders o
  ON o.customer_id = c.customer_id GROUP BY c.city ORDER BY order_count DESC, c.city ASC NULLS LAST LIMIT 10"""
PAYMENT_DELAY_SQL = f"""SELECT {_day('o.order_date')} AS day,
  avg(CAST(sign(epoch_us(p.transaction_date) - epoch_us(o.order_date)) *
      (abs(epoch_us(p.transaction_date) - epoch_us(o.order_date)) // 3600000000) AS BIGINT)) AS avg_delay_hours,
  count(*) AS pair_count
FROM shop_payments p JOIN shop_orders o ON o.order_id = p.order_id WHERE p.status = 'completed' GROUP BY ALL"""
RECENT_CUSTOMERS_SQL = ("SELECT customer_id, name, email, city, country, created_at FROM shop_customers "
                        "ORDER BY created_at DESC NULLS LAST, customer_id LIMIT 10")
RECENT_ORDERS_SQL = ("SELECT o.order_id, o.order_date, c.name, o.total_amount, o.status FROM shop_orders o "
                     "JOIN shop_customers c ON c.customer_id = o.customer_id ORDER BY o.order_date DESC NULLS LAST, o.order_id LIMIT 10")
RECENT_PAYMENTS_SQL = ("SELECT payment_id, transaction_date, amount, status, payment_method, "
                       "card_type || ' ****' || last_4_digits AS card_label FROM shop_payments "
                       "ORDER BY transaction_date DESC NULLS LAST, payment_id LIMIT 10")
CUSTOMER_PROFILE_SQL = """WITH target AS (
  SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
  ORDER BY count(*) DESC, customer_id LIMIT 1)
SELECT c.customer_id, c.name, c.email, c.phone, c.city, c.country, o.order_id, o.order_date, o.total_amount, o.status
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
WHERE c.customer_id = (SELECT customer_id FROM target)
ORDER BY o.order_date DESC NULLS LAST, o.order_id"""
ORDER_ITEM_DETAILS_SQL = """SELECT o.order_id, o.order_date, c.name, i.item_pos, i.product_name, i.price, i.quantity,
  CAST(i.price * i.quantity AS DECIMAL(21,2)) AS line_total
FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id JOIN shop_order_items i ON i.order_id = o.order_id
WHERE o.order_id = (SELECT min(order_id) FROM shop_orders) ORDER BY i.item_pos"""

REVENUE_CTE = """WITH per_instant AS (
  SELECT customer_id, order_date, sum(total_amount) AS amt FROM shop_orders
  WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY customer_id, order_date),
rev AS (
  SELECT order_date AS time, customer_id,
         CAST(sum(amt) OVER (PARTITION BY customer_id ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS DECIMAL(20,2)) AS total_revenue
  FROM per_instant)
"""
CUMULATIVE_REVENUE_SQL = REVENUE_CTE + "SELECT * FROM rev"
REVENUE_SUMMARY_SQL = REVENUE_CTE + ("SELECT count(DISTINCT customer_id) AS customers, count(*) AS snapshot_rows, "
                                     "min(time) AS first_time, max(time) AS last_time, "
                                     "CAST(sum(total_revenue) AS DECIMAL(38,2)) AS snapshot_sum FROM rev")
TOP_CUSTOMERS_BY_REVENUE_SQL = REVENUE_CTE + ("SELECT customer_id, max(total_revenue) AS max_revenue, count(*) AS snapshot_rows "
                                              "FROM rev GROUP BY customer_id ORDER BY max_revenue DESC, customer_id LIMIT 10")
REVENUE_KPIS_SQL = REVENUE_CTE + ("SELECT count(*) AS snapshot_rows, count(DISTINCT customer_id) AS customers, "
                                  "max(total_revenue) AS max_revenue FROM rev")
REVENUE_OVER_TIME_SQL = REVENUE_CTE + ("SELECT time, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS snapshot_sum "
                                       "FROM rev GROUP BY time ORDER BY time")
CUSTOMER_REVENUE_DETAILS_SQL = REVENUE_CTE + ("SELECT customer_id, max(total_revenue) AS max_revenue, min(total_revenue) AS min_revenue, "
                                              "count(*) AS snapshot_rows, min(time) AS first_time, max(time) AS last_time "
                                              "FROM rev GROUP BY customer_id ORDER BY max_revenue DESC, customer_id LIMIT 50")
CUSTOMER_REVENUE_SERIES_SQL = REVENUE_CTE + "SELECT time, customer_id, total_revenue FROM rev ORDER BY time, customer_id"
LATEST_REVENUE_SQL = REVENUE_CTE + "SELECT time, customer_id, total_revenue FROM rev ORDER BY time DESC, customer_id LIMIT 100"
DAILY_REVENUE_SNAPSHOTS_SQL = REVENUE_CTE + (f"SELECT {_day('time')} AS day, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS snapshot_sum, "
                                             "count(*) AS snapshot_rows FROM rev GROUP BY ALL ORDER BY day DESC LIMIT 30")
ORDERS_OVER_TIME_SQL = "SELECT order_date, count(*) AS order_count FROM shop_orders GROUP BY order_date"

REVENUE_HISTORY_UPDATE_SQL = f"""WITH stored AS ({CUMULATIVE_REVENUE_SQL}),
landed AS ({LAND_SHOP_ORDERS_SQL}),
every AS (
  SELECT customer_id, order_date, total_amount FROM shop_orders
  UNION ALL
  SELECT customer_id, order_date, total_amount FROM landed l
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id AND o.order_date = l.order_date)),
per_time AS (
  SELECT customer_id, order_date AS time, sum(total_amount) AS amount FROM every
  WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL),
totals AS (SELECT time, customer_id, CAST(sum(amount) OVER (PARTITION BY customer_id ORDER BY time) AS DECIMAL(20,2)) AS total_revenue FROM per_time)
SELECT t.*, CASE WHEN s.time IS NULL THEN 'new' WHEN s.total_revenue <> t.total_revenue THEN 'corrected' ELSE 'same' END AS change
FROM totals t LEFT JOIN stored s ON s.customer_id = t.customer_id AND s.time = t.time"""

COMMERCE_DAILY_KPIS_SQL = f"""WITH o AS ({LAND_SHOP_ORDERS_SQL}), p AS ({LAND_SHOP_PAYMENTS_SQL}),
od AS (SELECT CAST(order_date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS order_count, count(*) FILTER (WHERE status = 'completed') AS completed_count,
              count(DISTINCT customer_id) AS customer_count, coalesce(sum(total_amount), 0) AS order_total FROM o GROUP BY 1),
pd AS (SELECT CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS payment_count,
              sum(amount) FILTER (WHERE status = 'completed') AS payment_revenue FROM p GROUP BY 1)
SELECT coalesce(od.day, pd.day) AS day, coalesce(order_count, 0) AS order_count, coalesce(completed_count, 0) AS completed_count,
  coalesce(customer_count, 0) AS customer_count, CAST(coalesce(order_total, 0) AS DECIMAL(20,2)) AS order_total,
  CAST(CAST((CAST(order_total * 100 AS HUGEINT) * 2 + order_count) // (order_count * 2) AS DECIMAL(20,2)) / 100 AS DECIMAL(14,2)) AS avg_order_value,
  coalesce(payment_count, 0) AS payment_count, CAST(coalesce(payment_revenue, 0) AS DECIMAL(20,2)) AS payment_revenue
FROM od FULL JOIN pd ON od.day = pd.day"""

PAYMENT_RECONCILIATION_SQL = """WITH o AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC) = 1),
p AS (SELECT order_id, count(*) AS n, coalesce(sum(amount), 0) AS paid FROM shop_payments WHERE status = 'completed' AND order_id IS NOT NULL GROUP BY order_id)
SELECT coalesce(o.order_id, p.order_id) AS order_id, o.status AS order_status, o.total_amount AS order_total, coalesce(n, 0) AS payment_count,
  CAST(coalesce(paid, 0) AS DECIMAL(20,2)) AS paid_total,
  CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN n IS NULL THEN 'unpaid' WHEN o.total_amount IS NULL THEN 'unknown'
       WHEN paid < o.total_amount THEN 'underpaid' WHEN paid > o.total_amount THEN 'overpaid' ELSE 'paid' END AS state
FROM o FULL JOIN p ON o.order_id = p.order_id"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH h AS (SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM h GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, order_count, a.orders AS orders_a, b.orders AS orders_b,
  order_count * (SELECT count(DISTINCT order_id) FROM h)::DOUBLE / (a.orders::DOUBLE * b.orders) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b"""

CUSTOMER_RETENTION_SQL = """WITH o AS (
  SELECT customer_id, total_amount, date_trunc('month', order_date AT TIME ZONE 'UTC')::DATE AS month
  FROM shop_orders WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC) = 1),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM o),
s AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size, count(DISTINCT customer_id) AS active_count,
  count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
FROM c JOIN s USING (cohort_month) GROUP BY ALL"""
