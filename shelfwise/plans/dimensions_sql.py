"""Reference SQL (DuckDB dialect) for the dimension jobs."""

ENRICH_STORES_SQL = """
WITH d AS (SELECT * FROM donor_settings WHERE category IS NULL),
mx AS (SELECT store_id, max(changed_at) AS t FROM d GROUP BY store_id),
m AS (SELECT d.store_id, min(d.donor_id) AS donor FROM d JOIN mx ON mx.store_id = d.store_id AND d.changed_at = mx.t
      GROUP BY d.store_id)
SELECT s.store_id, s.name, s.hub_id, s.city_id, s.division,
       (s.store_type = 'concentrator' OR s.format = 'XL') AS is_concentrator,
       coalesce(CAST(m.donor AS VARCHAR), 'x') AS config_model
FROM shops s LEFT JOIN m ON m.store_id = s.store_id
"""

CATEGORY_LABELS = """
lab AS (SELECT category, trim(replace(common_label, '"', '')) AS label FROM catalog
        WHERE NOT is_deleted AND common_label IS NOT NULL),
pl AS (SELECT category, label, count(*) AS n FROM lab GROUP BY ALL),
pc AS (SELECT category, sum(n) AS n_labelled, max(n) AS top_n FROM pl GROUP BY category),
cats AS (SELECT DISTINCT category FROM catalog),
labels AS (
  SELECT c.category,
         coalesce((SELECT min(pl.label) FROM pl WHERE pl.category = c.category
                   AND pl.n / pc.n_labelled >= 0.95), c.category) AS label,
         coalesce(pc.n_labelled, 0) AS n_labelled,
         coalesce(pc.top_n / pc.n_labelled, 0.0) AS top_share
  FROM cats c LEFT JOIN pc ON pc.category = c.category)
"""

DOMINANT_LABEL_SQL = "WITH " + CATEGORY_LABELS + """
SELECT category, label, CAST(n_labelled AS BIGINT) AS n_labelled, top_share FROM labels
"""

ELIGIBLE_PRODUCTS_SQL = "WITH " + CATEGORY_LABELS + """
SELECT p.product_id, p.name, p.category, p.product_type, l.label AS common_category
FROM catalog p LEFT JOIN labels l ON l.category = p.category
WHERE NOT p.is_deleted AND p.product_type IN ('goods', 'kit')
  AND split_part(p.category, ' ', 1) IN ('garden', 'paint', 'tool')
"""

RESOLVE_DONORS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, category
                               ORDER BY changed_at DESC, donor_id DESC NULLS LAST) AS rn
  FROM donor_settings),
l AS (SELECT store_id, category, donor_id FROM r WHERE rn = 1 AND donor_id IS NOT NULL
      AND store_id IN (SELECT store_id FROM shops)),
cats AS (SELECT DISTINCT category FROM catalog),
grid AS (SELECT s.store_id, c.category FROM shops s, cats c),
j AS (
  SELECT g.store_id, g.category, o.donor_id AS own, d.donor_id AS def
  FROM grid g
  LEFT JOIN l o ON o.store_id = g.store_id AND o.category = g.category
  LEFT JOIN l d ON d.store_id = g.store_id AND d.category IS NULL)
SELECT store_id, category, coalesce(own, def) AS donor_id,
       CASE WHEN own IS NOT NULL THEN 'category' ELSE 'default' END AS source
FROM j WHERE coalesce(own, def) IS NOT NULL
"""

SLOW_MOVER_BLOCKS_SQL = """
WITH live AS (SELECT * FROM target_register WHERE quantity IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY type_id, store_id, product_id
                               ORDER BY period DESC, recorded_at DESC, quantity DESC) AS rn
  FROM live),
state AS (SELECT * FROM ranked WHERE rn = 1 AND quantity <> 0),
auto AS (SELECT DISTINCT store_id, product_id FROM state s JOIN layer_types t ON t.type_id = s.type_id AND t.class = 'auto'),
manual AS (SELECT DISTINCT store_id, product_id FROM state s JOIN layer_types t ON t.type_id = s.type_id AND t.class = 'manual'),
mv AS (SELECT store_id, product_id, sum(coalesce(general, 0)) AS moved FROM stock_moves
       WHERE year(day) = 2024 GROUP BY ALL)
SELECT a.store_id, a.product_id, coalesce(mv.moved, 0.0) AS moved
FROM auto a LEFT JOIN mv ON mv.store_id = a.store_id AND mv.product_id = a.product_id
WHERE NOT EXISTS (SELECT 1 FROM manual m WHERE m.store_id = a.store_id AND m.product_id = a.product_id)
  AND coalesce(mv.moved, 0) < 2
"""
