"""Reference SQL (DuckDB dialect) for the forecasting jobs.

The backtest targets for the run date 2024-12-16 are the Mondays 2024-11-18,
2024-11-25, 2024-12-02 and 2024-12-09.
"""

CATEGORY_BACKTEST_BODY = """
s AS (SELECT ds, category, sum(coalesce(y, 0)) AS y FROM weekly_sales GROUP BY ALL),
cats AS (SELECT DISTINCT category FROM s),
tg AS (SELECT unnest([DATE '2024-11-18', DATE '2024-11-25', DATE '2024-12-02', DATE '2024-12-09']) AS target),
lg AS (SELECT unnest([1, 2, 4]) AS lag),
md AS (SELECT unnest(['seasonal_naive', 'last_value']) AS model),
g AS (SELECT md.model, CAST(lg.lag AS INTEGER) AS lag, tg.target,
             CAST(tg.target - INTERVAL (lg.lag * 7) DAY AS DATE) AS cutoff, c.category
      FROM md, lg, tg, cats c),
f AS (
  SELECT g.*,
    CASE WHEN g.model = 'seasonal_naive' THEN
           CASE WHEN CAST(g.target - INTERVAL 364 DAY AS DATE) <= g.cutoff THEN
             coalesce((SELECT y FROM s WHERE s.category = g.category AND s.ds = CAST(g.target - INTERVAL 364 DAY AS DATE)), 0.0)
           ELSE 0.0 END
         ELSE coalesce((SELECT arg_max(y, ds) FROM s WHERE s.category = g.category AND s.ds <= g.cutoff), 0.0)
    END AS forecast,
    coalesce((SELECT y FROM s WHERE s.category = g.category AND s.ds = g.target), 0.0) AS actual
  FROM g)
"""

CATEGORY_BACKTEST_SQL = "WITH " + CATEGORY_BACKTEST_BODY + """
SELECT model, lag, target, cutoff, category, forecast, actual FROM f
"""

HUB_BACKTEST_SQL = """
WITH s AS (SELECT ds, category, hub_id, sum(coalesce(y, 0)) AS y FROM weekly_sales GROUP BY ALL),
k AS (SELECT DISTINCT category, hub_id FROM s),
tg AS (SELECT unnest([DATE '2024-11-18', DATE '2024-11-25', DATE '2024-12-02', DATE '2024-12-09']) AS target),
lg AS (SELECT unnest([1, 2]) AS lag),
g AS (SELECT CAST(lg.lag AS INTEGER) AS lag, tg.target,
             CAST(DATE '2024-11-18' - INTERVAL (lg.lag * 7) DAY AS DATE) AS cutoff, k.category, k.hub_id
      FROM lg, tg, k)
SELECT g.lag, g.target, g.cutoff, g.category, g.hub_id,
       CASE WHEN CAST(g.target - INTERVAL 364 DAY AS DATE) <= g.cutoff THEN
         coalesce((SELECT y FROM s WHERE s.category = g.category AND s.hub_id = g.hub_id
                   AND s.ds = CAST(g.target - INTERVAL 364 DAY AS DATE)), 0.0) ELSE 0.0 END AS forecast,
       coalesce((SELECT y FROM s WHERE s.category = g.category AND s.hub_id = g.hub_id AND s.ds = g.target), 0.0) AS actual
FROM g
"""

FORECAST_METRICS_SQL = "WITH " + CATEGORY_BACKTEST_BODY + """,
m AS (
  SELECT model, lag,
         CASE WHEN sum(actual) <> 0 THEN sum(forecast) / sum(actual) - 1 END AS dif,
         avg(abs(forecast - actual)) AS mae,
         avg(CASE WHEN actual <> 0 THEN abs(forecast - actual) / actual ELSE 0.0 END) AS mape,
         CASE WHEN sum(actual) > 0 THEN sum(abs(forecast - actual)) / sum(actual) ELSE 0.0 END AS wape
  FROM f GROUP BY model, lag)
SELECT model, lag, 'dif' AS metric, dif AS value FROM m
UNION ALL SELECT model, lag, 'mae', mae FROM m
UNION ALL SELECT model, lag, 'mape', mape FROM m
UNION ALL SELECT model, lag, 'wape', wape FROM m
"""

BEST_MODEL_SQL = "WITH " + CATEGORY_BACKTEST_BODY + """,
v AS (SELECT category, model, avg(abs(forecast - actual)) AS mae FROM f GROUP BY ALL
      HAVING count(DISTINCT (lag, target)) = 12 AND sum(forecast) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY mae, model) AS rn FROM v)
SELECT category, model, mae FROM r WHERE rn = 1
"""

ELIGIBLE_SERIES_SQL = """
SELECT category, hub_id, min(ds) AS first_sale, max(ds) AS last_sale
FROM weekly_sales WHERE y > 0 GROUP BY ALL
HAVING min(ds) <= DATE '2024-12-30' - INTERVAL 365 DAY AND max(ds) >= DATE '2024-12-30' - INTERVAL 28 DAY
"""

DENSIFY_SERIES_SQL = """
WITH w AS (SELECT DISTINCT ds FROM weekly_sales WHERE ds >= DATE '2023-01-02'),
f AS (SELECT CAST((SELECT max(ds) FROM w) + INTERVAL (7 * i) DAY AS DATE) AS ds FROM range(1, 9) t(i)),
weeks AS (SELECT ds, false AS is_future FROM w UNION ALL SELECT ds, true FROM f),
k AS (SELECT DISTINCT category, hub_id FROM weekly_sales),
v AS (SELECT ds, category, hub_id, sum(coalesce(y, 0)) AS y FROM weekly_sales WHERE ds >= DATE '2023-01-02' GROUP BY ALL)
SELECT weeks.ds, k.category, k.hub_id, coalesce(v.y, 0.0) AS y, weeks.is_future
FROM weeks CROSS JOIN k LEFT JOIN v ON v.ds = weeks.ds AND v.category = k.category AND v.hub_id = k.hub_id
"""

DISAGGREGATE_BODY = """
s AS (SELECT ds, category, sum(coalesce(y, 0)) AS y FROM weekly_sales GROUP BY ALL),
lvl AS (SELECT c.category, coalesce((SELECT sum(y) FROM s WHERE s.category = c.category
                                     AND s.ds BETWEEN DATE '2024-11-11' AND DATE '2024-12-30'), 0.0) / 8 AS level
        FROM (SELECT DISTINCT category FROM s) c),
fc AS (SELECT CAST(DATE '2025-01-06' + INTERVAL (7 * i) DAY AS DATE) AS ds, lvl.category, lvl.level
       FROM range(0, 8) t(i), lvl),
ph AS (SELECT category, hub_id, sum(coalesce(y, 0)) AS s FROM weekly_sales
       WHERE ds BETWEEN DATE '2024-10-07' AND DATE '2024-12-30' GROUP BY ALL),
sh AS (SELECT category, hub_id,
              CASE WHEN sum(s) OVER (PARTITION BY category) > 0 THEN s / sum(s) OVER (PARTITION BY category)
                   ELSE 1.0 / count(*) OVER (PARTITION BY category) END AS share FROM ph),
d AS (SELECT fc.ds, fc.category, sh.hub_id, fc.level * sh.share AS forecast FROM fc JOIN sh ON sh.category = fc.category)
"""

DISAGGREGATE_FORECAST_SQL = "WITH " + DISAGGREGATE_BODY + "SELECT * FROM d"

VALUE_FORECAST_SQL = "WITH " + DISAGGREGATE_BODY + """,
u AS (SELECT ds, category, sum(forecast) AS units FROM d GROUP BY ALL),
days AS (SELECT CAST(date_trunc('month', u.ds + INTERVAL (i) DAY) AS DATE) AS month, u.category, u.units / 7.0 AS v
         FROM u, range(0, 7) t(i)),
p AS (SELECT category, avg(price) AS price FROM catalog WHERE NOT is_deleted GROUP BY category),
m AS (SELECT month, category, sum(v) AS units FROM days GROUP BY ALL)
SELECT m.month, m.category, m.units, m.units * p.price AS revenue FROM m LEFT JOIN p ON p.category = m.category
"""

HUB_VALUE_FORECAST_SQL = "WITH " + DISAGGREGATE_BODY + """,
p AS (SELECT category, avg(price) AS price FROM catalog WHERE NOT is_deleted GROUP BY category)
SELECT d.ds, d.hub_id, d.category, d.forecast AS units, d.forecast * p.price AS revenue
FROM d LEFT JOIN p ON p.category = d.category
"""
