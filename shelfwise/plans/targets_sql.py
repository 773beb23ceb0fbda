"""Reference SQL (DuckDB dialect) stating what the target-register jobs return.

Each constant reads the planning tables as views named after them and is used by
the test suite to check the Spark jobs row for row.
"""

LATEST_LIVE_TARGETS = """
live AS (SELECT * FROM target_register WHERE quantity IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY type_id, store_id, product_id
                               ORDER BY period DESC, recorded_at DESC, quantity DESC) AS rn
  FROM live),
state AS (SELECT type_id, store_id, product_id, quantity, period, recorded_at
          FROM ranked WHERE rn = 1 AND quantity <> 0)
"""

CURRENT_TARGETS_SQL = "WITH " + LATEST_LIVE_TARGETS + """
SELECT * FROM state
"""

TARGET_DELTA_BODY = """
live AS (SELECT * FROM target_register WHERE quantity IS NOT NULL),
old_r AS (
  SELECT *, row_number() OVER (PARTITION BY type_id, store_id, product_id
                               ORDER BY period DESC, recorded_at DESC, quantity DESC) AS rn
  FROM live WHERE period < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
old_s AS (SELECT type_id, store_id, product_id, quantity FROM old_r WHERE rn = 1 AND quantity <> 0),
new_r AS (
  SELECT *, row_number() OVER (PARTITION BY type_id, store_id, product_id
                               ORDER BY period DESC, recorded_at DESC, quantity DESC) AS rn
  FROM live WHERE period >= TIMESTAMPTZ '2024-01-01 00:00:00+00'),
new_s AS (SELECT type_id, store_id, product_id, quantity FROM new_r WHERE rn = 1),
j AS (
  SELECT coalesce(o.type_id, n.type_id) AS type_id,
         coalesce(o.store_id, n.store_id) AS store_id,
         coalesce(o.product_id, n.product_id) AS product_id,
         o.quantity AS oq, n.quantity AS nq
  FROM old_s o FULL OUTER JOIN new_s n
    ON o.type_id = n.type_id AND o.store_id = n.store_id AND o.product_id = n.product_id),
delta AS (
  SELECT type_id, store_id, product_id,
         coalesce(oq, 0.0) AS old_quantity, coalesce(nq, 0.0) AS new_quantity,
         CASE WHEN coalesce(oq, 0) <> 0 AND coalesce(nq, 0) <> 0 THEN 'changed'
              WHEN coalesce(oq, 0) <> 0 THEN 'zeroed'
              WHEN coalesce(nq, 0) <> 0 THEN 'new' END AS status
  FROM j
  WHERE abs(coalesce(nq, -0.0001) - coalesce(oq, -0.0001)) > 0.0001)
"""

TARGET_DELTA_SQL = "WITH " + TARGET_DELTA_BODY + """
SELECT * FROM delta
"""

PUBLISH_GUARD_VERDICT_SQL = "WITH " + TARGET_DELTA_BODY + """,
c AS (
  SELECT (SELECT count(*) FROM old_s) AS old_rows,
         (SELECT count(*) FROM new_s) AS new_rows,
         (SELECT count(*) FROM delta) AS delta_rows,
         (SELECT coalesce(sum(new_quantity), 0.0) FROM delta) AS new_sum),
v AS (
  SELECT *, CASE WHEN old_rows = 0 AND new_rows = 0 THEN 'both_empty'
                 WHEN delta_rows = 0 THEN 'empty_delta'
                 WHEN old_rows / greatest(new_rows, 0.001) > 20 AND old_rows > 100 THEN 'shrunk'
                 WHEN abs(new_sum) < 2 AND delta_rows > 2000 THEN 'zeroing' END AS reason
  FROM c)
SELECT old_rows, new_rows, delta_rows, new_sum, reason IS NULL AS passed, reason FROM v
"""

RETRACT_ALL_TARGETS_SQL = "WITH " + LATEST_LIVE_TARGETS + """
SELECT type_id, store_id, product_id, quantity AS old_quantity, 0.0 AS new_quantity, 'zeroed' AS status
FROM state
WHERE type_id IN ('L03', 'L07') AND abs(quantity) > 0.0001
"""

PUBLISH_TARGET_CHANGES_SQL = "WITH " + TARGET_DELTA_BODY + """
SELECT d.type_id, d.store_id, d.product_id, d.old_quantity, d.new_quantity, d.status,
       coalesce(lt.over_capacity <> 0, true) AS over_capacity,
       'targets' || s.topic_suffix AS topic,
       d.type_id || CAST(d.store_id AS VARCHAR) || CAST(d.product_id AS VARCHAR) AS msg_key,
       trunc(d.new_quantity) = 0 AS is_delete
FROM delta d
JOIN shops s ON s.store_id = d.store_id AND s.topic_suffix IS NOT NULL
LEFT JOIN layer_types lt ON lt.type_id = d.type_id
"""

CAPACITY_STATE_BODY = """
cap_{name} AS (
  SELECT *, row_number() OVER (PARTITION BY type_id, store_id, category, unit
                               ORDER BY period DESC, recorded_at DESC, min_count DESC,
                                        max_count DESC NULLS LAST) AS rn
  FROM capacity_register
  WHERE division = 'north' AND period < TIMESTAMPTZ '{next_day} 00:00:00+00'),
{name} AS (SELECT type_id, store_id, category, unit, period, recorded_at, min_count, max_count
           FROM cap_{name} WHERE rn = 1 {zero_rule})
"""

CAPACITY_STATE_SQL = "WITH " + CAPACITY_STATE_BODY.format(
    name="state", next_day="2024-11-16", zero_rule="AND min_count <> 0") + """
SELECT * FROM state
"""

CAPACITY_BREACHES_SQL = "WITH targets AS (" + CURRENT_TARGETS_SQL + "), capacities AS (" + CAPACITY_STATE_SQL + """),
loads AS (SELECT t.type_id, t.store_id, c.category, c.unit, sum(t.quantity) AS load
          FROM targets t JOIN catalog c USING (product_id) GROUP BY ALL)
SELECT l.*, max_count::DOUBLE AS max_count, load - max_count AS excess, coalesce(over_capacity <> 0, true) AS may_exceed
FROM loads l JOIN capacities USING (type_id, store_id, category, unit) LEFT JOIN layer_types y USING (type_id)
WHERE load - max_count > 0.0001
"""

CAPACITY_DELTA_SQL = (
    "WITH "
    + CAPACITY_STATE_BODY.format(name="old_s", next_day="2024-07-01", zero_rule="AND min_count <> 0")
    + ","
    + CAPACITY_STATE_BODY.format(name="new_s", next_day="2024-11-16", zero_rule="")
    + """,
j AS (
  SELECT coalesce(o.type_id, n.type_id) AS type_id, coalesce(o.store_id, n.store_id) AS store_id,
         coalesce(o.category, n.category) AS category, coalesce(o.unit, n.unit) AS unit,
         o.type_id IS NOT NULL AS has_o, n.type_id IS NOT NULL AS has_n,
         o.min_count AS omin, coalesce(o.max_count, 0) AS omax,
         n.min_count AS nmin, coalesce(n.max_count, 0) AS nmax
  FROM old_s o FULL OUTER JOIN new_s n
    ON o.type_id = n.type_id AND o.store_id = n.store_id AND o.category = n.category AND o.unit = n.unit),
k AS (
  SELECT *,
    CASE WHEN has_o THEN omin ELSE 0 END AS old_min, CASE WHEN has_o THEN omax ELSE 0 END AS old_max,
    CASE WHEN has_n THEN nmin ELSE 0 END AS new_min, CASE WHEN has_n THEN nmax ELSE 0 END AS new_max
  FROM j
  WHERE abs(CASE WHEN has_n THEN nmin ELSE -0.0001 END - CASE WHEN has_o THEN omin ELSE -0.0001 END)
      + abs(CASE WHEN has_n THEN nmax ELSE -0.0001 END - CASE WHEN has_o THEN omax ELSE -0.0001 END) > 0.0001)
SELECT type_id, store_id, category, unit, old_min, old_max, new_min, new_max,
       CASE WHEN abs(old_min) + abs(old_max) > 0 AND abs(new_min) + abs(new_max) > 0 THEN 'changed'
            WHEN abs(old_min) + abs(old_max) > 0 THEN 'zeroed'
            WHEN abs(new_min) + abs(new_max) > 0 THEN 'new' END AS status
FROM k
""")

ACTIVE_LAYERS_SQL = "WITH " + LATEST_LIVE_TARGETS + """
SELECT store_id, product_id, count(DISTINCT s.type_id) AS n_types
FROM state s JOIN layer_types lt ON lt.type_id = s.type_id AND lt.class = 'auto'
GROUP BY store_id, product_id
"""

OVERLAP_ACTIONS_SQL = "WITH " + LATEST_LIVE_TARGETS + """,
g AS (SELECT store_id, product_id FROM state WHERE type_id = 'L01'),
m AS (SELECT store_id, product_id, quantity FROM state WHERE type_id = 'L02')
SELECT coalesce(g.store_id, m.store_id) AS store_id, coalesce(g.product_id, m.product_id) AS product_id,
       CASE WHEN g.store_id IS NOT NULL AND m.store_id IS NOT NULL THEN 'zero_general'
            WHEN m.store_id IS NOT NULL THEN 'keep' ELSE 'retire' END AS action,
       CASE WHEN g.store_id IS NOT NULL AND m.store_id IS NOT NULL THEN 0.0
            WHEN m.store_id IS NOT NULL THEN m.quantity ELSE -1.0 END AS value
FROM g FULL OUTER JOIN m ON g.store_id = m.store_id AND g.product_id = m.product_id
"""

EXCLUDE_CATEGORIES_SQL = "WITH " + LATEST_LIVE_TARGETS + """
SELECT s.type_id, s.store_id, s.product_id, s.quantity
FROM state s LEFT JOIN catalog c ON c.product_id = s.product_id
WHERE NOT (s.type_id IN ('L01', 'L02', 'L05')
           AND (starts_with(c.category, 'bath') OR starts_with(c.category, 'roof'))
           AND c.category IS NOT NULL)
"""

TARGET_VALUE_STOCK_SQL = "WITH " + LATEST_LIVE_TARGETS + """
SELECT s.store_id, c.category, sum(s.quantity) AS units, sum(s.quantity * c.price) AS value,
       count(DISTINCT s.product_id) AS products
FROM state s JOIN catalog c ON c.product_id = s.product_id JOIN shops sh ON sh.store_id = s.store_id
GROUP BY s.store_id, c.category
"""

IDS_TO_NAMES_SQL = "WITH " + LATEST_LIVE_TARGETS + """
SELECT lt.name AS type_name, sh.name AS store_name, c.name AS product_name, s.quantity, s.period
FROM state s
LEFT JOIN shops sh ON sh.store_id = s.store_id
LEFT JOIN catalog c ON c.product_id = s.product_id
LEFT JOIN layer_types lt ON lt.type_id = s.type_id
"""

EXPORT_TARGETS_CSV_SQL = "WITH " + LATEST_LIVE_TARGETS + """
SELECT type_id, CAST(store_id AS VARCHAR) AS store_id, CAST(product_id AS VARCHAR) AS product_id,
       replace(printf('%.8f', quantity), '.', ',') AS quantity,
       strftime(timezone('UTC', period), '%Y-%m-%d %H:%M:%S') AS period
FROM state
"""

ASOF_TARGETS_FOR_MOVES_SQL = """
WITH reg AS (
  SELECT store_id, product_id, CAST(timezone('UTC', period) AS DATE) AS d, period, recorded_at, quantity
  FROM target_register WHERE type_id = 'L01' AND quantity IS NOT NULL),
m AS (SELECT row_number() OVER () AS rid, day, store_id, product_id, general FROM stock_moves),
c AS (
  SELECT m.rid, r.quantity,
         row_number() OVER (PARTITION BY m.rid ORDER BY r.period DESC, r.recorded_at DESC, r.quantity DESC) AS rn
  FROM m JOIN reg r ON r.store_id = m.store_id AND r.product_id = m.product_id AND r.d <= m.day)
SELECT m.day, m.store_id, m.product_id, m.general, c.quantity AS target
FROM m LEFT JOIN c ON c.rid = m.rid AND c.rn = 1
"""

DELIVERY_RECONCILIATION_SQL = "WITH " + TARGET_DELTA_BODY + """,
mark AS (SELECT max(recorded_at) AS m FROM target_register WHERE recorded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
arr AS (SELECT DISTINCT type_id, store_id, product_id FROM target_register, mark WHERE recorded_at > mark.m),
ps AS (
  SELECT d.status, count(*) AS sent, count(a.type_id) AS arrived
  FROM delta d LEFT JOIN arr a ON a.type_id = d.type_id AND a.store_id = d.store_id AND a.product_id = d.product_id
  GROUP BY d.status),
allrows AS (SELECT status, sent, arrived FROM ps UNION ALL SELECT 'all', sum(sent), sum(arrived) FROM ps)
SELECT status, CAST(sent AS BIGINT) AS sent, CAST(arrived AS BIGINT) AS arrived, 100.0 * arrived / sent AS share,
       100.0 * arrived / sent < 100 AS shortfall
FROM allrows
"""

RUN_LOG_REPORT_SQL = """
WITH latest AS (
  SELECT run_id, attribute, value FROM job_log
  QUALIFY row_number() OVER (PARTITION BY run_id, attribute ORDER BY logged_at DESC, value DESC NULLS LAST) = 1),
runs AS (
  SELECT run_id, any_value(value) FILTER (attribute = 'task') AS task, CAST(try_cast(any_value(value) FILTER (attribute = 'started') AS TIMESTAMP) AS DATE) AS day,
         try_cast(any_value(value) FILTER (attribute = 'sent') AS BIGINT) AS sent,
         nullif(try_cast(any_value(value) FILTER (attribute = 'delivery_share') AS DOUBLE), 'nan'::DOUBLE) AS share,
         any_value(value) FILTER (attribute = 'finished') AS finished
  FROM latest GROUP BY run_id)
SELECT day, task, count(*) AS runs, count(*) FILTER (finished IS NULL) AS broken_off, CAST(coalesce(sum(sent), 0) AS BIGINT) AS rows_sent,
       sum(sent * share) / nullif(sum(sent) FILTER (share IS NOT NULL), 0) AS delivery_share
FROM runs GROUP BY ALL
"""
