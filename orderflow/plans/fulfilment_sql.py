"""Reference SQL (DuckDB dialect) stating what the fulfilment jobs return.

Each constant is a complete query over views named like the landed tables. They are written
independently of the Spark code, with window functions and ``QUALIFY`` where the jobs use
grouped struct maxima, and serve as test oracles at the default ``as_of``.
"""

AS_OF = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"

_EVENT_TS = r"""(try_strptime(
      (CASE WHEN regexp_full_match(event_date, '\d{8}') THEN event_date
            WHEN regexp_full_match(event_date, '\d{4}-\d{2}-\d{2}') THEN replace(event_date, '-', '') END) ||
      (CASE WHEN regexp_full_match(event_time, '\d{1,6}') THEN lpad(event_time, 6, '0')
            WHEN regexp_full_match(event_time, '\d{2}:\d{2}:\d{2}') THEN replace(event_time, ':', '') END),
      '%Y%m%d%H%M%S') AT TIME ZONE 'UTC')"""

_PACKED_DATE = """CASE WHEN {p} >= 0 AND {p} <= 99999999
      THEN CAST(try_strptime(lpad(CAST({p} AS VARCHAR), 8, '0'), '%m%d%Y') AS DATE) END"""


def _limit(key: str, col: str) -> str:
    return f"""CASE WHEN r.rules IS NOT NULL AND json_valid(r.rules) THEN coalesce(CAST(
        CASE WHEN CAST(floor((epoch_us(l.created_ts) % 86400000000) / 3600000000) AS INT)
                  < CAST(json_extract(r.rules, '$.order_time_before_hour') AS INT)
             THEN json_extract(r.rules, '$.then.{key}') ELSE json_extract(r.rules, '$.else.{key}') END
        AS INT), r.{col}) ELSE r.{col} END AS {col}"""


_LIMITS = ",\n    ".join(_limit(k, c) for k, c in (
    ("pick", "pick_sla_minutes"), ("stage", "stage_sla_minutes"),
    ("stage_complete", "stage_complete_sla_minutes"), ("pack", "pack_sla_minutes"),
    ("ship", "ship_sla_minutes")))

MODEL_CTES = f"""
hdr AS (
  SELECT * FROM order_headers WHERE branch_id IS NOT NULL AND order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY branch_id, order_id
          ORDER BY kafka_offset DESC, journal_seq DESC NULLS LAST, received_at DESC NULLS LAST) = 1),
lin AS (
  SELECT * FROM order_lines WHERE branch_id IS NOT NULL AND order_id IS NOT NULL AND line_no IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY branch_id, order_id, line_no
          ORDER BY kafka_offset DESC, journal_seq DESC NULLS LAST, received_at DESC NULLS LAST) = 1),
pck AS (
  SELECT * FROM pick_headers WHERE branch_id IS NOT NULL AND order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company, warehouse, branch_id, order_id, picker
          ORDER BY kafka_offset DESC, received_at DESC NULLS LAST) = 1),
rt0 AS (
  SELECT branch_id, nullif(trim(ship_method), '') AS ship_method, nullif(trim(route_type), '') AS route_type,
         nullif(trim(route_name), '') AS route_name, route_id, change_seq FROM ship_routes),
rt AS (
  SELECT * FROM rt0 WHERE branch_id IS NOT NULL AND ship_method IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY branch_id, ship_method ORDER BY change_seq DESC, route_id DESC) = 1),
rul AS (
  SELECT * FROM sla_rules QUALIFY row_number() OVER (PARTITION BY order_type ORDER BY updated_at DESC) = 1),
cls AS (
  SELECT h.branch_id, h.order_id, h.customer_no, nullif(trim(h.ship_method), '') AS ship_method,
         h.order_date_packed, h.type_code, h.record_status, r.route_type, r.route_name,
         CASE WHEN h.customer_no % 10000000000 = 64356 THEN 'KeyAccount'
              WHEN r.route_type = 'C' THEN 'StoreFulfillment' WHEN r.route_type = 'H' THEN 'HotShot'
              WHEN r.route_type = 'T' THEN 'Transfer' WHEN r.route_type = 'R' THEN 'Route'
              WHEN r.route_type IS NULL THEN 'Ecommerce' ELSE 'Regular' END AS base_order_type
  FROM hdr h LEFT JOIN rt r ON r.branch_id = h.branch_id AND r.ship_method = nullif(trim(h.ship_method), '')
  WHERE h.type_code = 3 AND h.record_status IS NOT NULL AND h.record_status NOT IN (0, 9)),
bo AS (
  SELECT branch_id, order_id, coalesce(bool_or(backorder_qty > 0), false) AS has_backorder,
         sum(backorder_qty) AS total_backorder_qty
  FROM lin WHERE record_status IS NOT NULL AND record_status NOT IN (0, 9)
             AND (exchange_flag IS NULL OR exchange_flag NOT IN ('D', 'J'))
  GROUP BY branch_id, order_id),
eff AS (
  SELECT c.*, coalesce(b.has_backorder, false) AS has_backorder, b.total_backorder_qty,
         CASE WHEN coalesce(b.has_backorder, false) THEN 'BO' ELSE c.base_order_type END AS effective_order_type
  FROM cls c LEFT JOIN bo b ON b.branch_id = c.branch_id AND b.order_id = c.order_id),
ev AS (SELECT *, {_EVENT_TS} AS event_ts FROM order_events),
ms AS (
  SELECT branch_id, order_id,
         min(event_ts) FILTER (WHERE event_code IN ('CRT', 'Q2O')) AS created_ts,
         min(event_ts) FILTER (WHERE event_code = 'RLS') AS pick_start_ts,
         min(event_ts) FILTER (WHERE event_code = 'PCK') AS pick_complete_ts,
         min(event_ts) FILTER (WHERE event_code = 'OSC') AS stage_start_ts,
         min(event_ts) FILTER (WHERE event_code = 'SPK') AS stage_complete_ts,
         min(event_ts) FILTER (WHERE event_code IN ('SVC', 'SHV')) AS ship_ts,
         min(event_ts) AS any_ts
  FROM ev WHERE event_ts IS NOT NULL GROUP BY branch_id, order_id),
lc AS (
  SELECT e.branch_id, e.order_id, e.effective_order_type AS order_type, e.base_order_type, e.ship_method,
         e.route_type, e.has_backorder, e.total_backorder_qty,
         coalesce(m.created_ts, m.any_ts) AS created_ts, m.pick_start_ts, m.pick_complete_ts,
         m.stage_start_ts, m.stage_complete_ts, m.ship_ts
  FROM eff e LEFT JOIN ms m ON m.branch_id = e.branch_id AND m.order_id = e.order_id),
evl AS (
  SELECT l.branch_id, l.order_id, l.order_type, l.ship_method, l.route_type, l.created_ts,
         l.pick_start_ts, l.pick_complete_ts, l.stage_start_ts, l.stage_complete_ts, l.ship_ts,
    {_LIMITS}
  FROM lc l JOIN rul r ON r.order_type = l.order_type
  WHERE l.created_ts IS NOT NULL AND l.order_type <> 'BO')"""


def _grade(d: str, lim: str) -> str:
    return (f"CASE WHEN ({d}) IS NULL OR ({lim}) IS NULL THEN NULL "
            f"WHEN ({d}) >= CAST({lim} AS BIGINT) * 60000000 THEN 'Delayed' "
            f"WHEN ({d}) * 5 >= CAST({lim} AS BIGINT) * 60000000 * 4 THEN 'Moving Slow' END")


_STAGES = (("pick", "pick_start_ts", "pick_complete_ts", "pick_sla_minutes"),
           ("stage_started", "pick_complete_ts", "stage_start_ts", "stage_sla_minutes"),
           ("stage_complete", "stage_start_ts", "stage_complete_ts", "stage_complete_sla_minutes"),
           ("ship", "stage_complete_ts", "ship_ts", "ship_sla_minutes"))

_RT = ",\n       ".join(
    f"CASE WHEN {s} IS NOT NULL AND {e} IS NULL THEN {_grade(f'epoch_us({AS_OF}) - epoch_us({s})', l)} END AS {n}_breach_state"
    for n, s, e, l in _STAGES)
_HI = ",\n       ".join(
    f"CASE WHEN ship_ts IS NOT NULL THEN {_grade(f'epoch_us({e}) - epoch_us({s})', l)} END AS {n}_breach_state"
    for n, s, e, l in _STAGES)

REPORT_CTES = MODEL_CTES + f""",
scored AS (
  SELECT branch_id, order_id, order_type, created_ts, 'REALTIME' AS breach_scope,
       {_RT}
  FROM evl
  UNION ALL
  SELECT branch_id, order_id, order_type, created_ts, 'HISTORICAL' AS breach_scope,
       {_HI}
  FROM evl),
rep AS (
  SELECT * FROM scored
  WHERE pick_breach_state IS NOT NULL OR stage_started_breach_state IS NOT NULL
     OR stage_complete_breach_state IS NOT NULL OR ship_breach_state IS NOT NULL),
stg AS (
  SELECT to_timestamp((epoch_us(created_ts) // 300000000) * 300) AS bucket, order_type, breach_scope,
         stage, sla_status
  FROM rep, (VALUES ('pick'), ('stage_started'), ('stage_complete'), ('ship')) s(stage),
       LATERAL (SELECT CASE stage WHEN 'pick' THEN pick_breach_state WHEN 'stage_started' THEN stage_started_breach_state
                 WHEN 'stage_complete' THEN stage_complete_breach_state ELSE ship_breach_state END AS sla_status)
  WHERE sla_status IN ('Delayed', 'Moving Slow'))"""

LAND_ORDER_HEADERS_SQL = "WITH" + MODEL_CTES + "\nSELECT * FROM hdr"
LAND_ORDER_LINES_SQL = "WITH" + MODEL_CTES + "\nSELECT * FROM lin"
LAND_PICK_HEADERS_SQL = ("WITH" + MODEL_CTES + "\nSELECT company, warehouse, branch_id, order_id, picker, "
                         "printed_at, kafka_offset, received_at FROM pck")
LOAD_SHIP_ROUTES_SQL = ("WITH" + MODEL_CTES + "\nSELECT branch_id, ship_method, route_type, route_name, "
                        "route_id, change_seq FROM rt")
CURRENT_SLA_RULES_SQL = "WITH" + MODEL_CTES + "\nSELECT * FROM rul"
DECODE_ORDER_DATES_SQL = ("WITH" + MODEL_CTES + "\nSELECT branch_id, order_id, order_date_packed, "
                          + _PACKED_DATE.format(p="order_date_packed") + " AS order_date FROM hdr")
ROUTE_TYPE_SUMMARY_SQL = ("WITH" + MODEL_CTES + "\nSELECT route_type, count(*) AS method_count, "
                          "count(DISTINCT branch_id) AS branch_count FROM rt GROUP BY route_type "
                          "ORDER BY route_type NULLS LAST")
CLASSIFY_ORDERS_SQL = "WITH" + MODEL_CTES + "\nSELECT * FROM cls"
EFFECTIVE_ORDER_TYPES_SQL = ("WITH" + MODEL_CTES + "\nSELECT branch_id, order_id, base_order_type, has_backorder, "
                             "CAST(total_backorder_qty AS BIGINT) AS total_backorder_qty, effective_order_type FROM eff")
ORDER_LIFECYCLE_SQL = ("WITH" + MODEL_CTES + "\nSELECT branch_id, order_id, order_type, has_backorder, "
                       "CAST(total_backorder_qty AS BIGINT) AS total_backorder_qty, created_ts, pick_start_ts, "
                       "pick_complete_ts, stage_start_ts, stage_complete_ts, ship_ts FROM lc")
WORKFLOW_STATUS_SQL = ("WITH" + MODEL_CTES + """
SELECT branch_id, order_id,
  CASE WHEN ship_ts IS NOT NULL THEN 'Ship' WHEN stage_complete_ts IS NOT NULL THEN 'StageC'
       WHEN stage_start_ts IS NOT NULL THEN 'StageS' WHEN pick_complete_ts IS NOT NULL THEN 'PickC'
       WHEN pick_start_ts IS NOT NULL THEN 'PickS' WHEN has_backorder THEN 'BO' ELSE ' ' END AS status
FROM lc""")
SLA_EVALUATION_SQL = "WITH" + MODEL_CTES + "\nSELECT * FROM evl"
SLA_DEADLINES_SQL = ("WITH" + MODEL_CTES + """
SELECT branch_id, order_id, order_type, created_ts,
  created_ts + to_minutes(CAST(pick_sla_minutes AS BIGINT)) AS pick_deadline,
  created_ts + to_minutes(CAST(stage_sla_minutes AS BIGINT)) AS stage_deadline,
  created_ts + to_minutes(CAST(pack_sla_minutes AS BIGINT)) AS pack_deadline,
  created_ts + to_minutes(CAST(ship_sla_minutes AS BIGINT)) AS ship_deadline
FROM evl""")
STATIC_SLA_SQL = ("WITH" + MODEL_CTES + """
SELECT c.branch_id, c.order_id, c.base_order_type, r.pick_sla_minutes, r.stage_sla_minutes,
       r.stage_complete_sla_minutes, r.pack_sla_minutes, r.ship_sla_minutes
FROM cls c LEFT JOIN rul r ON r.order_type = c.base_order_type""")

BREACH_REPORT_SQL = "WITH" + REPORT_CTES + "\nSELECT * FROM rep"
BREACH_ROLLUP_SQL = ("WITH" + REPORT_CTES + "\nSELECT bucket, stage, order_type, breach_scope, sla_status, "
                     "count(*) AS order_count FROM stg GROUP BY ALL")
BREACH_TREND_SQL = ("WITH" + REPORT_CTES + "\nSELECT bucket, order_type, breach_scope, sla_status, "
                    "count(*) AS order_count FROM stg WHERE stage = 'pick' GROUP BY ALL ORDER BY bucket")
BREACH_SUMMARY_SQL = ("WITH" + REPORT_CTES + "\nSELECT stage, order_type, sla_status, count(*) AS order_count "
                      "FROM stg GROUP BY ALL")

_NOW = f"epoch_us({AS_OF})"
_LIVE = (("Pick", "pick_start_ts", "pick_complete_ts", "pick_sla_minutes"),
         ("Stage", "stage_start_ts", "stage_complete_ts", "stage_complete_sla_minutes"),
         ("Ship", "stage_complete_ts", "ship_ts", "(pack_sla_minutes + ship_sla_minutes)"))


def _live_any(test: str) -> str:
    parts = []
    for _, s, e, lim in _LIVE:
        d = f"({_NOW} - epoch_us({s}))"
        L = f"(CAST({lim} AS BIGINT) * 60000000)"
        parts.append(f"coalesce({s} IS NOT NULL AND {e} IS NULL AND " + test.format(d=d, L=L) + ", false)")
    return " OR ".join(parts)


LIVE_DELAYED_COUNT_SQL = ("WITH" + MODEL_CTES + "\nSELECT count(*) FILTER (WHERE "
                          + _live_any("{d} > {L}") + ") AS delayed_orders FROM evl")
LIVE_SLOW_COUNT_SQL = ("WITH" + MODEL_CTES + "\nSELECT count(*) FILTER (WHERE "
                       + _live_any("{d} * 5 >= {L} * 4 AND {d} <= {L}") + ") AS slow_orders FROM evl")

_LIVE_ROWS = "\n  UNION ALL\n".join(
    f"  SELECT order_type, '{n}' AS stage_name, branch_id, order_id, {_NOW} - epoch_us({s}) AS el, "
    f"CAST({lim} AS INT) AS sla_minutes FROM evl WHERE {s} IS NOT NULL AND {e} IS NULL"
    for n, s, e, lim in _LIVE)

LIVE_BREACH_TABLE_SQL = "WITH" + MODEL_CTES + f""",
open_st AS (
{_LIVE_ROWS}),
m AS (SELECT *, CAST(round(CAST(el AS DECIMAL(38, 0)) / 60000000, 0) AS INT) AS elapsed_minutes
      FROM open_st WHERE sla_minutes IS NOT NULL)
SELECT order_type, stage_name,
       CASE WHEN el > CAST(sla_minutes AS BIGINT) * 60000000 THEN 'Delayed' ELSE 'Moving Slow' END AS breach_status,
       branch_id, order_id, elapsed_minutes, sla_minutes, sla_minutes - elapsed_minutes AS time_remaining,
       CAST(round(CAST(elapsed_minutes AS DECIMAL(20, 0)) * 100 / nullif(CAST(sla_minutes AS DECIMAL(20, 0)), 0), 1)
            AS DECIMAL(10, 1)) AS sla_used_pct
FROM m WHERE elapsed_minutes * 5 >= sla_minutes * 4
ORDER BY CASE WHEN el > CAST(sla_minutes AS BIGINT) * 60000000 THEN 0 ELSE 1 END, sla_used_pct DESC NULLS LAST"""


def _mins(s: str, e: str) -> str:
    d = f"(epoch_us({e}) - epoch_us({s}))"
    return f"CAST(sign({d}) * (abs({d}) // 60000000) AS BIGINT)"


def _fin(s: str, e: str, lim: str) -> str:
    d = f"(epoch_us({e}) - epoch_us({s}))"
    return (f"CASE WHEN {d} IS NULL OR {lim} IS NULL THEN NULL WHEN {d} >= CAST({lim} AS BIGINT) * 60000000 "
            f"THEN 'Delayed' WHEN {d} * 5 >= CAST({lim} AS BIGINT) * 60000000 * 4 THEN 'Moving Slow' "
            f"ELSE 'SLA Met' END")


DURATIONS_CTES = MODEL_CTES + f""",
dur AS (
  SELECT branch_id, order_id, order_type, created_ts AS order_time,
    {_mins('pick_start_ts', 'pick_complete_ts')} AS pick_minutes,
    {_mins('stage_start_ts', 'stage_complete_ts')} AS stage_minutes,
    CASE WHEN stage_complete_ts IS NOT NULL THEN CAST(0 AS BIGINT) END AS pack_minutes,
    {_mins('stage_complete_ts', 'ship_ts')} AS ship_minutes,
    {_mins('stage_complete_ts', 'ship_ts')} AS pack_ship_minutes,
    {_mins('created_ts', 'ship_ts')} AS cycle_minutes,
    {_fin('pick_start_ts', 'pick_complete_ts', 'pick_sla_minutes')} AS pick_status,
    {_fin('stage_start_ts', 'stage_complete_ts', 'stage_complete_sla_minutes')} AS stage_status,
    {_fin('stage_complete_ts', 'ship_ts', 'ship_sla_minutes')} AS ship_status,
    CASE WHEN ship_ts IS NOT NULL THEN 'Ship' WHEN stage_complete_ts IS NOT NULL THEN 'StageC'
         WHEN stage_start_ts IS NOT NULL THEN 'StageS' WHEN pick_complete_ts IS NOT NULL THEN 'PickC'
         WHEN pick_start_ts IS NOT NULL THEN 'PickS' ELSE ' ' END AS current_status
  FROM evl)"""

ORDER_SLA_DURATIONS_SQL = "WITH" + DURATIONS_CTES + "\nSELECT * FROM dur"
PICK_STATUS_ROLLUP_SQL = ("WITH" + DURATIONS_CTES + "\nSELECT to_timestamp((epoch_us(order_time) // 300000000) * 300) "
                          "AS bucket, order_type, pick_status, count(*) AS order_count FROM dur GROUP BY ALL")
ORDER_SLA_TREND_SQL = ("WITH" + DURATIONS_CTES + "\nSELECT order_time, order_type, branch_id, order_id, pick_status, "
                       "stage_status, ship_status FROM dur ORDER BY order_time")
ORDER_SLA_DETAILS_SQL = ("WITH" + DURATIONS_CTES + "\nSELECT order_time, order_type, branch_id, order_id, "
                         "pick_minutes, stage_minutes, ship_minutes, cycle_minutes, current_status FROM dur "
                         "ORDER BY order_time DESC NULLS LAST, branch_id DESC, order_id DESC LIMIT 500")
ORDER_TIMELINE_SQL = ("WITH ev AS (SELECT *, " + _EVENT_TS + " AS event_ts FROM order_events WHERE branch_id = 350), "
                      "first_order AS (SELECT min(order_id) AS order_id FROM ev) "
                      "SELECT event_code, event_ts, event_user, kafka_offset FROM ev "
                      "WHERE order_id = (SELECT order_id FROM first_order) "
                      "ORDER BY event_ts NULLS LAST, kafka_offset")

_FMT = "strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')"

CORE_CTES = MODEL_CTES + f""",
picked AS (SELECT DISTINCT branch_id, order_id FROM pck WHERE company = 1 AND warehouse = branch_id),
vbo AS (
  SELECT branch_id, order_id, coalesce(bool_or(backorder_qty > 0), false) AS has_backorder
  FROM lin WHERE record_status IS NOT NULL AND record_status NOT IN (0, 9)
             AND exchange_flag IS NOT NULL AND exchange_flag NOT IN ('D', 'J')
  GROUP BY branch_id, order_id),
lev AS (
  SELECT *, row_number() OVER (PARTITION BY branch_id, order_id, order_date, grp
                               ORDER BY event_ts DESC, received_at DESC) AS rn
  FROM (SELECT *, CASE WHEN event_code IN ('CRT', 'Q2O') THEN 'order' WHEN event_code = 'RLS' THEN 'pick_start'
                       WHEN event_code = 'PCK' THEN 'pick_complete' WHEN event_code = 'OSC' THEN 'stage_start'
                       WHEN event_code = 'SPK' THEN 'stage_complete' WHEN event_code IN ('SVC', 'SHV') THEN 'ship' END AS grp
        FROM ev WHERE event_ts IS NOT NULL)
  WHERE grp IS NOT NULL),
core AS (
  SELECT c.branch_id, c.order_id, c.base_order_type, b.has_backorder, r.pick_sla_minutes, r.stage_sla_minutes,
         r.stage_complete_sla_minutes, r.pack_sla_minutes, r.ship_sla_minutes,
         e1.event_ts AS order_ts, e1.received_at AS order_recv, e2.event_ts AS ps_ts, e2.received_at AS ps_recv,
         e3.event_ts AS pc_ts, e3.received_at AS pc_recv, e4.event_ts AS ss_ts, e4.received_at AS ss_recv,
         e5.event_ts AS sc_ts, e5.received_at AS sc_recv, e6.event_ts AS sh_ts, e6.received_at AS sh_recv
  FROM cls c
  JOIN picked p ON p.branch_id = c.branch_id AND p.order_id = c.order_id
  JOIN vbo b ON b.branch_id = c.branch_id AND b.order_id = c.order_id
  LEFT JOIN rul r ON r.order_type = c.base_order_type
  LEFT JOIN lev e1 ON e1.branch_id = c.branch_id AND e1.order_id = c.order_id AND e1.grp = 'order' AND e1.rn = 1
       AND e1.order_date = {_PACKED_DATE.format(p='c.order_date_packed')}
  LEFT JOIN lev e2 ON e2.branch_id = c.branch_id AND e2.order_id = c.order_id AND e2.grp = 'pick_start' AND e2.rn = 1
       AND e2.order_date = {_PACKED_DATE.format(p='c.order_date_packed')}
  LEFT JOIN lev e3 ON e3.branch_id = c.branch_id AND e3.order_id = c.order_id AND e3.grp = 'pick_complete' AND e3.rn = 1
       AND e3.order_date = {_PACKED_DATE.format(p='c.order_date_packed')}
  LEFT JOIN lev e4 ON e4.branch_id = c.branch_id AND e4.order_id = c.order_id AND e4.grp = 'stage_start' AND e4.rn = 1
       AND e4.order_date = {_PACKED_DATE.format(p='c.order_date_packed')}
  LEFT JOIN lev e5 ON e5.branch_id = c.branch_id AND e5.order_id = c.order_id AND e5.grp = 'stage_complete' AND e5.rn = 1
       AND e5.order_date = {_PACKED_DATE.format(p='c.order_date_packed')}
  LEFT JOIN lev e6 ON e6.branch_id = c.branch_id AND e6.order_id = c.order_id AND e6.grp = 'ship' AND e6.rn = 1
       AND e6.order_date = {_PACKED_DATE.format(p='c.order_date_packed')}),
core2 AS (
  SELECT *, CASE WHEN sh_ts IS NOT NULL THEN 'Ship' WHEN sc_ts IS NOT NULL THEN 'StageC' WHEN ss_ts IS NOT NULL THEN 'StageS'
                 WHEN pc_ts IS NOT NULL THEN 'PickC' WHEN ps_ts IS NOT NULL THEN 'PickS' WHEN has_backorder THEN 'BO'
                 ELSE ' ' END AS status
  FROM core)"""

FULFILMENT_SNAPSHOT_SQL = "WITH" + CORE_CTES + f"""
SELECT branch_id, order_id, base_order_type AS order_type, status, ship_sla_minutes AS ship_sla,
  {_FMT.format(c='order_ts')} AS order_dt, {_FMT.format(c='ps_ts')} AS pick_strt_dt, {_FMT.format(c='pc_ts')} AS pick_cmp_dt,
  {_FMT.format(c='ss_ts')} AS stage_strt_dt, {_FMT.format(c='sc_ts')} AS stage_cmp_dt, {_FMT.format(c='sc_ts')} AS pack_strt_dt,
  {_FMT.format(c='sc_ts')} AS pack_cmp_dt, {_FMT.format(c='sh_ts')} AS ship_dt, {_FMT.format(c='sh_ts')} AS invoice_dt
FROM core2"""

FULFILMENT_METRICS_SQL = "WITH" + CORE_CTES + """,
arr AS (SELECT branch_id, order_id, max(kafka_offset) AS latest_offset, max(received_at) AS last_update
        FROM order_headers GROUP BY branch_id, order_id)
SELECT c.branch_id, c.order_id, c.base_order_type AS order_type, c.status, c.order_recv AS order_received_at,
  c.ps_recv AS pick_start_received_at, c.pc_recv AS pick_complete_received_at, c.ss_recv AS stage_start_received_at,
  c.sc_recv AS stage_complete_received_at, c.sh_recv AS ship_received_at,
  coalesce(epoch_us(c.pc_recv) - epoch_us(c.ps_recv) > CAST(c.pick_sla_minutes AS BIGINT) * 60000000, false) AS pick_sla_breached,
  a.latest_offset, a.last_update
FROM core2 c LEFT JOIN arr a ON a.branch_id = c.branch_id AND a.order_id = c.order_id"""

ORDER_HEADER_DEAD_LETTERS_SQL = """SELECT *, CASE WHEN branch_id IS NULL THEN 'null branch_id' ELSE 'null order_id' END AS reason
FROM order_headers WHERE branch_id IS NULL OR order_id IS NULL"""
SHIP_ROUTE_BAD_ROWS_SQL = """SELECT count(*) AS bad_rows FROM ship_routes
WHERE branch_id IS NULL OR nullif(trim(ship_method), '') IS NULL"""

_STAGE_TIMES = "\n  UNION ALL ".join(
    f"SELECT branch_id, order_id, order_type, created_ts, ship_ts AS shipped, '{n}' AS stage, {i} AS place, {s} AS start_ts, {e} AS end_ts, {l} AS lim FROM evl"
    for i, (n, s, e, l) in enumerate(_STAGES))

SLA_ALERT_LOG_SQL = "WITH" + MODEL_CTES + f""",
st AS ({_STAGE_TIMES}),
lv AS (
  SELECT st.*, level, start_ts + to_microseconds(CAST(lim AS BIGINT) * share) AS raised_at
  FROM st, (VALUES ('Moving Slow', 48000000), ('Delayed', 60000000)) v(level, share))
SELECT branch_id, order_id, stage, level, order_type, raised_at, start_ts, end_ts FROM lv
WHERE raised_at <= {AS_OF} AND (end_ts IS NULL OR end_ts >= raised_at)"""

STAGE_BACKLOG_SQL = "WITH" + MODEL_CTES + f""",
st AS ({_STAGE_TIMES}),
hours AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-01 00:00:00+00', {AS_OF}, INTERVAL 1 HOUR)) AS snapshot_ts),
reached AS (
  SELECT snapshot_ts, stage, order_type, lim, epoch_us(snapshot_ts) - epoch_us(start_ts) AS waited
  FROM st JOIN hours ON start_ts <= snapshot_ts AND (shipped IS NULL OR shipped > snapshot_ts)
  QUALIFY row_number() OVER (PARTITION BY snapshot_ts, branch_id, order_id ORDER BY place DESC) = 1)
SELECT snapshot_ts, stage, order_type, count(*) AS open_count,
  count(*) FILTER (WHERE waited * 5 >= lim::BIGINT * 240000000 AND waited < lim::BIGINT * 60000000) AS slow_count,
  count(*) FILTER (WHERE waited >= lim::BIGINT * 60000000) AS delayed_count
FROM reached GROUP BY ALL"""

_PROPOSED = ", ".join(
    f"CASE WHEN r.order_type IS NULL THEN l.{c} ELSE {_limit(k, c).rsplit(' AS ', 1)[0]} END AS new_{c}" for k, c in (
        ("pick", "pick_sla_minutes"), ("stage", "stage_sla_minutes"), ("stage_complete", "stage_complete_sla_minutes"), ("ship", "ship_sla_minutes")))
_BOTH_LIMITS = " UNION ALL ".join(
    f"SELECT order_type, '{n}' AS stage, epoch_us({e}) - epoch_us({s}) AS took, {l}::BIGINT * 60000000 AS old, new_{l}::BIGINT * 60000000 AS new FROM two"
    for n, s, e, l in _STAGES)

SLA_RULE_IMPACT_SQL = "WITH" + MODEL_CTES + f""",
oldest AS (SELECT * FROM sla_rules QUALIFY row_number() OVER (PARTITION BY order_type ORDER BY updated_at) = 1),
two AS (SELECT l.*, {_PROPOSED} FROM evl l LEFT JOIN oldest r ON r.order_type = l.order_type WHERE l.ship_ts IS NOT NULL),
g AS (SELECT order_type, stage, coalesce(took >= old, false) AS was, coalesce(took >= new, false) AS becomes FROM ({_BOTH_LIMITS}) WHERE took IS NOT NULL)
SELECT order_type, stage, count(*) AS graded_count, count(*) FILTER (WHERE was) AS delayed_now, count(*) FILTER (WHERE becomes) AS delayed_proposed,
  count(*) FILTER (WHERE becomes AND NOT was) AS newly_delayed, count(*) FILTER (WHERE was AND NOT becomes) AS no_longer_delayed
FROM g GROUP BY ALL"""

ORDER_DATE_MISMATCHES_SQL = "WITH" + MODEL_CTES + """,
dated AS (
  SELECT branch_id, order_id, CASE
    WHEN order_date_packed BETWEEN 1000000 AND 99999999 THEN CAST(try_strptime(lpad(CAST(order_date_packed AS VARCHAR), 8, '0'), '%m%d%Y') AS DATE)
    WHEN order_date_packed BETWEEN 0 AND 99999 THEN CAST(try_strptime('20' || lpad(CAST(order_date_packed AS VARCHAR), 5, '0'), '%Y%j') AS DATE)
    END AS header_date FROM cls),
once AS (SELECT DISTINCT branch_id, order_id, order_date, event_code, kafka_partition, kafka_offset FROM order_events),
m AS (SELECT d.*, o.event_code, (o.order_date IS DISTINCT FROM d.header_date OR d.header_date IS NULL) AS differs
      FROM once o JOIN dated d ON d.branch_id = o.branch_id AND d.order_id = o.order_id),
c AS (SELECT branch_id, order_id, header_date, event_code, count(*) AS n, count(*) FILTER (WHERE differs) AS bad FROM m GROUP BY ALL)
SELECT branch_id, order_id, header_date, CAST(sum(n) AS BIGINT) AS event_count, CAST(sum(bad) AS BIGINT) AS mismatch_count,
  coalesce(string_agg(event_code, ',' ORDER BY event_code) FILTER (WHERE n = bad), '') AS missed_codes
FROM c GROUP BY branch_id, order_id, header_date HAVING sum(bad) > 0"""

ORDER_HEADER_HISTORY_SQL = """WITH r AS (
  SELECT DISTINCT * REPLACE (nullif(trim(ship_method), '') AS ship_method) FROM order_headers),
o AS (
  SELECT *, row_number() OVER w AS place, max(received_at) OVER w AS since,
    row(customer_no, type_code, record_status, order_date_packed, ship_method, po_number) AS state FROM r
  WINDOW w AS (PARTITION BY branch_id, order_id ORDER BY kafka_offset, journal_seq NULLS FIRST, received_at NULLS FIRST ROWS UNBOUNDED PRECEDING)),
v AS (
  SELECT * FROM o QUALIFY place = 1 OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY branch_id, order_id ORDER BY place))
SELECT branch_id, order_id, row_number() OVER w AS version, since AS valid_from, lead(since) OVER w AS valid_to,
  customer_no, type_code, record_status, order_date_packed, ship_method, po_number
FROM v WINDOW w AS (PARTITION BY branch_id, order_id ORDER BY place)"""

_ANY_LATE = " OR ".join(f"coalesce(epoch_us({e}) - epoch_us({s}) >= {l}::BIGINT * 60000000, false)" for _, s, e, l in _STAGES)
BRANCH_DAILY_SCORECARD_SQL = "WITH" + MODEL_CTES + f""",
done AS (SELECT branch_id, order_id, {_ANY_LATE} AS late, (epoch_us(ship_ts) - epoch_us(created_ts)) // 1000000 AS took FROM evl WHERE ship_ts IS NOT NULL)
SELECT l.branch_id, CAST(l.created_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS order_count, count(*) FILTER (WHERE has_backorder) AS backorder_count,
  count(d.order_id) AS shipped_count, count(*) FILTER (WHERE NOT late) AS on_time_count,
  quantile_disc(took, 0.5) AS median_cycle_seconds, quantile_disc(took, 0.9) AS p90_cycle_seconds
FROM lc l LEFT JOIN done d ON d.branch_id = l.branch_id AND d.order_id = l.order_id
WHERE l.created_ts IS NOT NULL GROUP BY ALL"""
