"""Reference SQL (DuckDB dialect) for the profiling and reporting jobs."""

PROFILE_NUMERIC_SQL = """
WITH l AS (
  SELECT division, 'sales_area' AS "column", CAST(sales_area AS DOUBLE) AS value FROM shops
  UNION ALL SELECT division, 'warehouse_area', CAST(warehouse_area AS DOUBLE) FROM shops
  UNION ALL SELECT division, 'supply_days', CAST(supply_days AS DOUBLE) FROM shops
  UNION ALL SELECT division, 'latitude', CAST(latitude AS DOUBLE) FROM shops)
SELECT division, "column", count(value) AS n, count(*) - count(value) AS nulls, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM l GROUP BY division, "column"
"""

PROFILE_CATEGORICAL_SQL = """
WITH l AS (
  UNPIVOT (SELECT category, product_type, common_label, unit FROM catalog)
  ON category, product_type, common_label, unit INTO NAME "column" VALUE value),
c AS (SELECT "column", value, count(*) AS freq FROM l WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY freq DESC, value) AS rn FROM c)
SELECT "column", CAST(sum(freq) AS BIGINT) AS n, count(*) AS "distinct",
       max(CASE WHEN rn = 1 THEN value END) AS top, max(CASE WHEN rn = 1 THEN freq END) AS freq
FROM r GROUP BY "column"
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT sales_area AS x FROM shops WHERE sales_area > 0),
s AS (SELECT min(x) AS lo, (max(x) - min(x)) / 10 AS w FROM v),
b AS (SELECT least(greatest(coalesce(CAST(ceil((x - lo) / nullif(w, 0)) AS INTEGER), 1), 1), 10) AS bin
      FROM v, s),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11))
SELECT g.bin, s.lo + (g.bin - 1) * s.w AS lower, s.lo + g.bin * s.w AS upper,
       CAST((SELECT count(*) FROM b WHERE b.bin = g.bin) AS BIGINT) AS n
FROM g, s
"""

CORRELATION_MATRIX_SQL = """
WITH cols AS (SELECT unnest(['age','height_cm','weight_kg','waist_cm','systolic','hemoglobin','gtp','smoker']) AS c),
l AS (
  UNPIVOT (SELECT check_id, CAST(age AS DOUBLE) AS age, height_cm, weight_kg, waist_cm, systolic, hemoglobin, gtp,
                  CAST(smoker AS DOUBLE) AS smoker FROM health_checks)
  ON age, height_cm, weight_kg, waist_cm, systolic, hemoglobin, gtp, smoker INTO NAME c VALUE v),
p AS (
  SELECT x.c AS a, y.c AS b, x.v AS xv, y.v AS yv
  FROM l x JOIN l y ON x.check_id = y.check_id)
SELECT a, b, CASE WHEN min(xv) = max(xv) OR min(yv) = max(yv) THEN NULL ELSE corr(xv, yv) END AS corr
FROM p GROUP BY a, b
"""

GROUP_QUANTILES_SQL = """
SELECT category, quantile_cont(y, 0.25) AS q25, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q75,
       avg(y) AS mean, abs(avg(y) - quantile_cont(y, 0.5)) < 1e-9 AS mean_is_median
FROM weekly_sales WHERE y IS NOT NULL GROUP BY category
"""

PRICE_BUCKETS_SQL = """
SELECT CAST(50 * floor(price / 50) AS DOUBLE) AS bucket, list_sort(list(product_id)) AS product_ids, count(*) AS n
FROM catalog GROUP BY 1
"""

CATEGORY_PIVOT_SQL = """
SELECT hub_id, ds,
       coalesce(sum(CASE WHEN category = 'garden hoses' THEN y END), 0.0) AS garden_hoses,
       coalesce(sum(CASE WHEN category = 'paint rollers' THEN y END), 0.0) AS paint_rollers,
       coalesce(sum(CASE WHEN category = 'tool bits' THEN y END), 0.0) AS tool_bits
FROM weekly_sales
WHERE year(ds) = 2024 AND category IN ('garden hoses', 'paint rollers', 'tool bits')
GROUP BY hub_id, ds
"""

SALES_RUNNING_TOTALS_SQL = """
WITH s AS (SELECT ds, category, hub_id, coalesce(y, 0.0) AS y FROM weekly_sales),
w AS (
  SELECT ds, category, hub_id, y,
         sum(y) OVER (PARTITION BY category, hub_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_y,
         sum(y) OVER (PARTITION BY category, hub_id) AS total,
         coalesce(lag(y) OVER (PARTITION BY category, hub_id ORDER BY ds), 0.0) AS prev
  FROM s)
SELECT ds, category, hub_id, cum_y, CASE WHEN total <> 0 THEN cum_y / total END AS cum_share,
       CASE WHEN y <> 0 THEN prev / y END AS prev_ratio
FROM w
"""

EMAIL_DOMAINS_SQL = """
SELECT trim(lower(string_split(contact_email, '@')[-1])) AS domain, count(*) AS n
FROM shops WHERE contact_email LIKE '%@%' GROUP BY 1
"""

TABLE_CHECKS_SQL = """
SELECT 'shops' AS "table", count(*) AS rows, count(DISTINCT store_id) AS distinct_keys,
       count(*) = 0 AS empty, count(*) > count(DISTINCT store_id) AS duplicated FROM shops
UNION ALL
SELECT 'catalog', count(*), count(DISTINCT product_id), count(*) = 0, count(*) > count(DISTINCT product_id) FROM catalog
UNION ALL
SELECT 'layer_types', count(*), count(DISTINCT type_id), count(*) = 0, count(*) > count(DISTINCT type_id) FROM layer_types
UNION ALL
SELECT 'weekly_sales', count(*), count(DISTINCT (ds, category, hub_id)) FILTER (WHERE ds IS NOT NULL AND category IS NOT NULL AND hub_id IS NOT NULL),
       count(*) = 0,
       count(*) > count(DISTINCT (ds, category, hub_id)) FILTER (WHERE ds IS NOT NULL AND category IS NOT NULL AND hub_id IS NOT NULL)
FROM weekly_sales
"""

HUB_MOVEMENTS_SQL = """
WITH r AS (
  SELECT CAST(date_trunc('week', m.day) AS DATE) AS week, m.day, m.store_id, c.category, m.general, m.reserve, m.exposition
  FROM stock_moves m
  JOIN shops s ON s.store_id = m.store_id AND s.store_type IN ('store', 'hypermarket')
  JOIN catalog c ON c.product_id = m.product_id)
SELECT week, day, store_id, category,
       coalesce(sum(general), 0.0) AS general, coalesce(sum(reserve), 0.0) AS reserve,
       coalesce(sum(exposition), 0.0) AS exposition
FROM r WHERE week BETWEEN DATE '2024-09-10' AND DATE '2024-10-08'
GROUP BY ALL
"""

ATTACH_RATE_SQL = """
WITH h AS (SELECT DISTINCT l.l_orderkey AS r, p.p_type AS c FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey),
b AS (SELECT c, count(*) AS n FROM h GROUP BY c),
p AS (SELECT x.c AS base, y.c AS addon, count(*) AS both FROM h x JOIN h y ON x.r = y.r AND x.c <> y.c GROUP BY ALL)
SELECT p.base, p.addon, b.n AS base_receipts, p.both, p.both / b.n AS rate FROM p JOIN b ON b.c = p.base
"""

ORPHAN_KEYS_SQL = """
SELECT 'target_register' AS "table", 'store_id' AS "column", count(store_id) AS rows, count(store_id) FILTER (store_id NOT IN (SELECT store_id FROM shops)) AS orphan_rows,
       count(DISTINCT store_id) AS ids, count(DISTINCT store_id) FILTER (store_id NOT IN (SELECT store_id FROM shops)) AS orphan_ids FROM target_register
UNION ALL
SELECT 'capacity_register' AS "table", 'store_id' AS "column", count(store_id) AS rows, count(store_id) FILTER (store_id NOT IN (SELECT store_id FROM shops)) AS orphan_rows,
       count(DISTINCT store_id) AS ids, count(DISTINCT store_id) FILTER (store_id NOT IN (SELECT store_id FROM shops)) AS orphan_ids FROM capacity_register
UNION ALL
SELECT 'stock_moves' AS "table", 'store_id' AS "column", count(store_id) AS rows, count(store_id) FILTER (store_id NOT IN (SELECT store_id FROM shops)) AS orphan_rows,
       count(DISTINCT store_id) AS ids, count(DISTINCT store_id) FILTER (store_id NOT IN (SELECT store_id FROM shops)) AS orphan_ids FROM stock_moves
UNION ALL
SELECT 'donor_settings' AS "table", 'store_id' AS "column", count(store_id) AS rows, count(store_id) FILTER (store_id NOT IN (SELECT store_id FROM shops)) AS orphan_rows,
       count(DISTINCT store_id) AS ids, count(DISTINCT store_id) FILTER (store_id NOT IN (SELECT store_id FROM shops)) AS orphan_ids FROM donor_settings
UNION ALL
SELECT 'transit_stops' AS "table", 'store_id' AS "column", count(store_id) AS rows, count(store_id) FILTER (store_id NOT IN (SELECT store_id FROM shops)) AS orphan_rows,
       count(DISTINCT store_id) AS ids, count(DISTINCT store_id) FILTER (store_id NOT IN (SELECT store_id FROM shops)) AS orphan_ids FROM transit_stops
UNION ALL
SELECT 'donor_settings' AS "table", 'donor_id' AS "column", count(donor_id) AS rows, count(donor_id) FILTER (donor_id NOT IN (SELECT store_id FROM shops)) AS orphan_rows,
       count(DISTINCT donor_id) AS ids, count(DISTINCT donor_id) FILTER (donor_id NOT IN (SELECT store_id FROM shops)) AS orphan_ids FROM donor_settings
UNION ALL
SELECT 'target_register' AS "table", 'product_id' AS "column", count(product_id) AS rows, count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM catalog)) AS orphan_rows,
       count(DISTINCT product_id) AS ids, count(DISTINCT product_id) FILTER (product_id NOT IN (SELECT product_id FROM catalog)) AS orphan_ids FROM target_register
UNION ALL
SELECT 'stock_moves' AS "table", 'product_id' AS "column", count(product_id) AS rows, count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM catalog)) AS orphan_rows,
       count(DISTINCT product_id) AS ids, count(DISTINCT product_id) FILTER (product_id NOT IN (SELECT product_id FROM catalog)) AS orphan_ids FROM stock_moves
UNION ALL
SELECT 'target_register' AS "table", 'type_id' AS "column", count(type_id) AS rows, count(type_id) FILTER (type_id NOT IN (SELECT type_id FROM layer_types)) AS orphan_rows,
       count(DISTINCT type_id) AS ids, count(DISTINCT type_id) FILTER (type_id NOT IN (SELECT type_id FROM layer_types)) AS orphan_ids FROM target_register
UNION ALL
SELECT 'capacity_register' AS "table", 'type_id' AS "column", count(type_id) AS rows, count(type_id) FILTER (type_id NOT IN (SELECT type_id FROM layer_types)) AS orphan_rows,
       count(DISTINCT type_id) AS ids, count(DISTINCT type_id) FILTER (type_id NOT IN (SELECT type_id FROM layer_types)) AS orphan_ids FROM capacity_register
"""

ABC_PRODUCTS_SQL = """
WITH v AS (SELECT s.hub_id, m.product_id, CAST(round(sum(m.general) * any_value(c.price) * 10000) AS BIGINT) AS ticks
           FROM stock_moves m JOIN shops s USING (store_id) JOIN catalog c USING (product_id)
           WHERE year(m.day) = 2024 GROUP BY ALL),
r AS (SELECT *, sum(ticks) OVER (PARTITION BY hub_id) AS total, dense_rank() OVER (PARTITION BY hub_id ORDER BY ticks DESC) AS rank,
             sum(ticks) OVER (PARTITION BY hub_id ORDER BY ticks DESC RANGE UNBOUNDED PRECEDING)
             - sum(ticks) OVER (PARTITION BY hub_id, ticks) AS ahead
      FROM v WHERE ticks > 0)
SELECT hub_id, product_id, ticks / 10000 AS value, ticks / total AS share, rank,
       CASE WHEN ahead * 5 < total * 4 THEN 'A' WHEN ahead * 20 < total * 19 THEN 'B' ELSE 'C' END AS class
FROM r
"""
