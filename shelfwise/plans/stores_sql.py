"""Reference SQL (DuckDB dialect) for the store feature jobs, written as brute force."""

KM = """(degrees(acos(least(greatest(
    sin(radians({a}.latitude)) * sin(radians({b}.latitude))
  + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * cos(radians({a}.longitude - {b}.longitude)),
  -1.0), 1.0))) * 60 * 1.1515 * 1.609344)"""

STORE_RIVAL_DISTANCES_SQL = """
SELECT s.store_id, r.site_id, round(""" + KM.format(a="s", b="r") + """, 2) AS km
FROM shops s, rival_sites r
WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL AND round(""" + KM.format(a="s", b="r") + """, 2) <= 3
"""

NEIGHBOUR_COUNTS_SQL = """
WITH own AS (
  SELECT s.store_id, round(""" + KM.format(a="s", b="o") + """, 2) AS km
  FROM shops s JOIN shops o ON o.store_id <> s.store_id
  WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL AND o.latitude IS NOT NULL AND o.longitude IS NOT NULL),
riv AS (
  SELECT s.store_id, round(""" + KM.format(a="s", b="r") + """, 2) AS km
  FROM shops s, rival_sites r WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL)
SELECT s.store_id,
  CASE WHEN s.latitude IS NOT NULL AND s.longitude IS NOT NULL THEN
    (SELECT count(*) FROM own WHERE own.store_id = s.store_id AND km > 0 AND km <= 1) END AS own_1km,
  CASE WHEN s.latitude IS NOT NULL AND s.longitude IS NOT NULL THEN
    (SELECT count(*) FROM own WHERE own.store_id = s.store_id AND km > 0 AND km <= 3) END AS own_3km,
  CASE WHEN s.latitude IS NOT NULL AND s.longitude IS NOT NULL THEN
    (SELECT count(*) FROM riv WHERE riv.store_id = s.store_id AND km <= 1) END AS rival_1km,
  CASE WHEN s.latitude IS NOT NULL AND s.longitude IS NOT NULL THEN
    (SELECT count(*) FROM riv WHERE riv.store_id = s.store_id AND km <= 3) END AS rival_3km,
  (SELECT count(*) FROM shops c WHERE c.city_id = s.city_id) AS city_stores
FROM shops s
"""

ROUTE_ACCESS_SQL = """
WITH st AS (
  SELECT s.store_id, s.city_id, t.route_id, t.from_name, t.to_name,
         """ + KM.format(a="s", b="t") + """ * 1000 AS m
  FROM shops s JOIN transit_stops t ON t.store_id = s.store_id
  WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL),
per AS (
  SELECT s.store_id, s.city_id,
         (SELECT count(*) FROM (SELECT DISTINCT route_id, from_name, to_name FROM st
                                WHERE st.store_id = s.store_id AND m <= 100)) AS routes_100,
         (SELECT count(*) FROM (SELECT DISTINCT route_id, from_name, to_name FROM st
                                WHERE st.store_id = s.store_id AND m <= 300)) AS routes_300
  FROM shops s WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL)
SELECT store_id, routes_100, routes_300,
       (SELECT avg(p.routes_300) FROM per p WHERE p.city_id = per.city_id AND p.routes_300 > 0) AS city_mean_300
FROM per
"""

IMPUTE_STORE_AREAS_SQL = """
WITH c AS (SELECT city_id, round_even(median(sales_area) FILTER (WHERE sales_area > 0), 0) AS cs,
                  round_even(median(warehouse_area) FILTER (WHERE warehouse_area > 0), 0) AS cw
           FROM shops GROUP BY city_id),
h AS (SELECT hub_id, round_even(median(sales_area) FILTER (WHERE sales_area > 0), 0) AS hs,
             round_even(median(warehouse_area) FILTER (WHERE warehouse_area > 0), 0) AS hw
      FROM shops GROUP BY hub_id)
SELECT s.store_id,
       CASE WHEN s.sales_area > 0 THEN s.sales_area ELSE coalesce(c.cs, h.hs) END AS sales_area,
       CASE WHEN s.warehouse_area > 0 THEN s.warehouse_area ELSE coalesce(c.cw, h.hw) END AS warehouse_area
FROM shops s LEFT JOIN c ON c.city_id = s.city_id LEFT JOIN h ON h.hub_id = s.hub_id
"""

YEAR_SALES = """
ys AS (SELECT store_id, sum(coalesce(general, 0)) AS y FROM stock_moves WHERE year(day) = 2024 GROUP BY store_id)
"""

STORE_COHORTS_SQL = "WITH " + YEAR_SALES + """,
t AS (SELECT store_id AS target_id, hub_id FROM shops WHERE opened > DATE '2025-01-01' - INTERVAL 60 DAY),
c AS (
  SELECT t.target_id, s.store_id, t.hub_id, 'old' AS status
  FROM t JOIN shops s ON s.hub_id = t.hub_id AND s.opened <= DATE '2025-01-01' - INTERVAL 60 DAY
  UNION ALL SELECT target_id, target_id, hub_id, 'new' FROM t)
SELECT c.target_id, c.store_id, c.hub_id, c.status, coalesce(ys.y, 0.0) AS y
FROM c LEFT JOIN ys ON ys.store_id = c.store_id
"""

NEW_STORE_CHECKS_SQL = f"""
WITH cohort AS ({STORE_COHORTS_SQL}), areas AS ({IMPUTE_STORE_AREAS_SQL}), near AS ({NEIGHBOUR_COUNTS_SQL}), routes AS ({ROUTE_ACCESS_SQL}),
features AS (SELECT s.store_id, a.sales_area, a.warehouse_area, s.supply_days, n.own_3km, n.rival_3km, r.routes_300
             FROM shops s JOIN areas a USING (store_id) JOIN near n USING (store_id) LEFT JOIN routes r USING (store_id)),
long AS (""" + " UNION ALL ".join(
    f"SELECT store_id, '{c}' AS feature, {c}::DOUBLE AS value FROM features"
    for c in ("sales_area", "warehouse_area", "supply_days", "own_3km", "rival_3km", "routes_300")) + """),
g AS (SELECT target_id, feature, max(value) FILTER (status = 'new') AS value, count(value) AS n,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3, count(*) AS stores,
             count(*) FILTER (status = 'old') AS old_stores, avg(y) FILTER (status = 'old') AS y_mean, median(y) FILTER (status = 'old') AS y_median
      FROM cohort JOIN long USING (store_id) GROUP BY ALL),
o AS (SELECT *, NOT coalesce(value > q1 - 1.5 * (q3 - q1) AND value < q3 + 1.5 * (q3 - q1), false) AS outlier FROM g)
SELECT target_id, feature, value, n, q1, q3, outlier, NOT outlier AND stores >= 13 AS usable, old_stores, y_mean, y_median FROM o
"""

INTERACTION_FEATURES_SQL = """
WITH s AS (SELECT store_id, CAST(sales_area AS DOUBLE) AS a, CAST(warehouse_area AS DOUBLE) AS w,
                  CAST(supply_days AS DOUBLE) AS d FROM shops)
SELECT store_id, a * a AS sales_area_sq, w * w AS warehouse_area_sq, d * d AS supply_days_sq,
       a * w AS sales_area_x_warehouse_area, a * d AS sales_area_x_supply_days, w * d AS warehouse_area_x_supply_days,
       CASE WHEN w = 0 THEN 0.0 ELSE a / w END AS sales_area_div_warehouse_area,
       CASE WHEN d = 0 THEN 0.0 ELSE a / d END AS sales_area_div_supply_days,
       CASE WHEN d = 0 THEN 0.0 ELSE w / d END AS warehouse_area_div_supply_days
FROM s
"""

HUB_LINEAR_FIT_SQL = "WITH " + YEAR_SALES + """,
d AS (SELECT s.hub_id, s.sales_area AS x, coalesce(ys.y, 0.0) AS y
      FROM shops s LEFT JOIN ys ON ys.store_id = s.store_id WHERE s.sales_area > 0)
SELECT hub_id, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL ELSE pow(corr(x, y), 2) END AS r2
FROM d GROUP BY hub_id HAVING count(*) >= 3
"""

IQR_FILTER_SQL = """
WITH f AS (
  SELECT hub_id,
         quantile_cont(sales_area, 0.25) AS a1, quantile_cont(sales_area, 0.75) AS a3,
         quantile_cont(warehouse_area, 0.25) AS w1, quantile_cont(warehouse_area, 0.75) AS w3
  FROM shops GROUP BY hub_id)
SELECT s.store_id, s.hub_id, s.sales_area, s.warehouse_area
FROM shops s JOIN f ON f.hub_id = s.hub_id
WHERE s.sales_area > a1 - 1.5 * (a3 - a1) AND s.sales_area < a3 + 1.5 * (a3 - a1)
  AND s.warehouse_area > w1 - 1.5 * (w3 - w1) AND s.warehouse_area < w3 + 1.5 * (w3 - w1)
"""

TRIM_EXTREMES_SQL = "WITH " + YEAR_SALES + """,
d AS (SELECT s.store_id, s.hub_id, s.sales_area, coalesce(ys.y, 0.0) AS actual
      FROM shops s LEFT JOIN ys ON ys.store_id = s.store_id WHERE s.sales_area > 0),
r AS (SELECT *, actual / (sales_area * (sum(actual) OVER (PARTITION BY hub_id) / sum(sales_area) OVER (PARTITION BY hub_id))) AS ratio
      FROM d),
o AS (SELECT *, row_number() OVER (PARTITION BY hub_id ORDER BY ratio NULLS LAST, store_id) AS pos,
             count(*) OVER (PARTITION BY hub_id) AS size FROM r)
SELECT store_id, hub_id, ratio FROM o WHERE pos > 2 AND pos <= size - 2
"""

ONE_HOT_SQL = """
SELECT store_id,
  CAST(coalesce(store_type = 'store', false) AS INTEGER) AS store_type_store,
  CAST(coalesce(store_type = 'hypermarket', false) AS INTEGER) AS store_type_hypermarket,
  CAST(coalesce(store_type = 'pickup', false) AS INTEGER) AS store_type_pickup,
  CAST(coalesce(store_type = 'concentrator', false) AS INTEGER) AS store_type_concentrator,
  CAST(coalesce(store_type = 'outlet', false) AS INTEGER) AS store_type_outlet,
  CAST(coalesce(format = 'S', false) AS INTEGER) AS format_S,
  CAST(coalesce(format = 'M', false) AS INTEGER) AS format_M,
  CAST(coalesce(format = 'L', false) AS INTEGER) AS format_L,
  CAST(coalesce(format = 'XL', false) AS INTEGER) AS format_XL,
  CAST(coalesce(format = 'online', false) AS INTEGER) AS format_online
FROM shops
"""

FREQUENCY_RANK_SQL = """
WITH c AS (SELECT store_type AS value, count(*) AS count FROM shops GROUP BY 1),
o AS (SELECT *, sum(count) OVER (ORDER BY count DESC, value NULLS LAST ROWS UNBOUNDED PRECEDING) / sum(count) OVER () AS share,
             CASE WHEN lag(count) OVER (ORDER BY count DESC, value NULLS LAST) / count > 11 THEN 1 ELSE 0 END AS d
      FROM c),
p AS (SELECT *, sum(d) OVER (ORDER BY count DESC, value NULLS LAST ROWS UNBOUNDED PRECEDING) AS drops,
             share - trunc(CAST(share AS DECIMAL(38, 36)) / CAST(0.2::DOUBLE AS DECIMAL(38, 36)))::DOUBLE * 0.2 AS r
      FROM o)
SELECT value, count, CAST(round((share - r) / 0.2) + drops AS INTEGER) AS rank FROM p
"""

MATURE_RANKS = "{col}_ranks AS (" + FREQUENCY_RANK_SQL.replace("store_type", "{col}").replace("FROM shops", "FROM shops WHERE opened <= DATE '2024-11-02'") + ")"
ENCODE_NEW_STORES_SQL = "WITH " + ",".join(MATURE_RANKS.format(col=c) for c in ("city_id", "store_type", "format")) + """,
coded AS (SELECT store_id, opened > DATE '2024-11-02' AS is_new, a.rank AS a, b.rank AS b, c.rank AS c
          FROM shops s LEFT JOIN city_id_ranks a ON s.city_id IS NOT DISTINCT FROM a.value
          LEFT JOIN store_type_ranks b ON s.store_type IS NOT DISTINCT FROM b.value
          LEFT JOIN format_ranks c ON s.format IS NOT DISTINCT FROM c.value
          WHERE opened IS NOT NULL)
SELECT store_id, is_new, coalesce(a, max(a) OVER (PARTITION BY is_new)) AS city_rank,
       coalesce(b, max(b) OVER (PARTITION BY is_new)) AS type_rank, coalesce(c, max(c) OVER (PARTITION BY is_new)) AS format_rank
FROM coded
"""

CLUSTER_PROFILE_SQL = "WITH " + YEAR_SALES + """,
m AS (SELECT max(sales_area) AS ms, max(warehouse_area) AS mw FROM shops),
d AS (SELECT s.format, coalesce(s.sales_area, 0) / m.ms AS f1, coalesce(s.warehouse_area, 0) / m.mw AS f2,
             coalesce(ys.y, 0.0) AS y
      FROM shops s CROSS JOIN m LEFT JOIN ys ON ys.store_id = s.store_id),
g AS (SELECT format, count(*) AS n, avg(y) AS mean_y, avg(f1) AS c1, avg(f2) AS c2 FROM d GROUP BY format)
SELECT a.format, b.format AS other, a.n, a.mean_y, sqrt(pow(a.c1 - b.c1, 2) + pow(a.c2 - b.c2, 2)) AS distance
FROM g a JOIN g b ON a.format <> b.format
"""

STORE_SILHOUETTE_SQL = """
WITH p AS (SELECT store_id, hub_id, city_id, latitude AS x, longitude AS y FROM shops
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pc AS (
  SELECT a.store_id, a.hub_id, a.city_id, b.city_id AS oc, avg(sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2))) AS md
  FROM p a JOIN p b ON a.hub_id = b.hub_id AND a.store_id <> b.store_id GROUP BY ALL),
ab AS (
  SELECT p.store_id, p.hub_id,
         (SELECT md FROM pc WHERE pc.store_id = p.store_id AND pc.oc = p.city_id) AS a,
         (SELECT min(md) FROM pc WHERE pc.store_id = p.store_id AND pc.oc <> p.city_id) AS b
  FROM p),
s AS (SELECT hub_id, CASE WHEN a IS NULL THEN 0.0 ELSE coalesce((b - a) / greatest(a, b), 0.0) END AS s FROM ab)
SELECT hub_id, count(*) AS n, avg(s) AS silhouette FROM s
WHERE hub_id IN (SELECT hub_id FROM p GROUP BY hub_id HAVING count(DISTINCT city_id) >= 2)
GROUP BY hub_id
"""

STORE_FEATURE_SCREEN_SQL = "WITH " + YEAR_SALES + """,
d AS (SELECT s.store_id, coalesce(ys.y, 0.0) AS y, (row_number() OVER (ORDER BY s.store_id) - 1) % 5 AS fold,
             CAST(s.sales_area AS DOUBLE) AS sales_area, CAST(s.warehouse_area AS DOUBLE) AS warehouse_area,
             CAST(s.supply_days AS DOUBLE) AS supply_days, CAST(s.has_parking AS DOUBLE) AS has_parking
      FROM shops s LEFT JOIN ys ON ys.store_id = s.store_id),
l AS (SELECT * FROM (UNPIVOT d ON sales_area, warehouse_area, supply_days, has_parking INTO NAME feature VALUE x)),
f AS (SELECT DISTINCT feature, fold AS k FROM l),
tr AS (SELECT f.feature, f.k, l.x, l.y FROM f JOIN l ON l.feature = f.feature AND l.fold <> f.k),
fit AS (SELECT feature, k, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, avg(y) AS my
        FROM tr GROUP BY feature, k HAVING count(*) >= 2),
te_m AS (SELECT feature, fold AS k, avg(y) AS my FROM l GROUP BY feature, fold),
r_tr AS (SELECT tr.feature, tr.k,
                1 - sum(pow(tr.y - (fit.a + fit.b * tr.x), 2)) / nullif(sum(pow(tr.y - fit.my, 2)), 0) AS r2
         FROM tr JOIN fit ON fit.feature = tr.feature AND fit.k = tr.k GROUP BY tr.feature, tr.k),
r_te AS (SELECT l.feature, l.fold AS k,
                1 - sum(pow(l.y - (fit.a + fit.b * l.x), 2)) / nullif(sum(pow(l.y - te_m.my, 2)), 0) AS r2
         FROM l JOIN fit ON fit.feature = l.feature AND fit.k = l.fold
         JOIN te_m ON te_m.feature = l.feature AND te_m.k = l.fold GROUP BY l.feature, l.fold)
SELECT fit.feature, count(*) AS folds, avg(r_tr.r2) AS train_r2, avg(r_te.r2) AS test_r2
FROM fit LEFT JOIN r_tr ON r_tr.feature = fit.feature AND r_tr.k = fit.k
         LEFT JOIN r_te ON r_te.feature = fit.feature AND r_te.k = fit.k
GROUP BY fit.feature
"""
