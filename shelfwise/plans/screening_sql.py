"""Reference SQL (DuckDB dialect) for the screening jobs."""

CLASS_WEIGHTS_SQL = """
SELECT is_male, count(*) FILTER (WHERE smoker = 1) AS positives, count(*) FILTER (WHERE smoker = 0) AS negatives,
       CASE WHEN count(*) FILTER (WHERE smoker = 1) > 0
            THEN count(*) FILTER (WHERE smoker = 0) / count(*) FILTER (WHERE smoker = 1) END AS weight
FROM health_checks GROUP BY is_male
"""

ROC_AUC_SQL = """
WITH r AS (
  SELECT age, smoker, rank() OVER (PARTITION BY age ORDER BY hemoglobin) AS lo,
         count(*) OVER (PARTITION BY age, hemoglobin) AS ties
  FROM health_checks),
g AS (
  SELECT age, count(*) AS n, count(*) FILTER (WHERE smoker = 1) AS p, count(*) FILTER (WHERE smoker = 0) AS q,
         sum(CASE WHEN smoker = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rs
  FROM r GROUP BY age),
ra AS (
  SELECT smoker, rank() OVER (ORDER BY hemoglobin) AS lo, count(*) OVER (PARTITION BY hemoglobin) AS ties
  FROM health_checks),
a AS (
  SELECT NULL::INTEGER AS age, count(*) AS n, count(*) FILTER (WHERE smoker = 1) AS p,
         count(*) FILTER (WHERE smoker = 0) AS q,
         sum(CASE WHEN smoker = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rs
  FROM ra)
SELECT age, n, CASE WHEN p > 0 AND q > 0 THEN (rs - p * (p + 1) / 2.0) / (p * q) END AS auc
FROM (SELECT * FROM g UNION ALL SELECT * FROM a)
"""

DERIVE_MEASURES_SQL = """
SELECT check_id, weight_kg / pow(height_cm / 100.0, 2) AS bmi,
       CASE WHEN diastolic <> 0 THEN systolic / diastolic END AS bp_ratio,
       CAST(floor(age / 5) * 5 AS INTEGER) AS age_bin, sin(floor(age / 5) * 5) AS age_sin,
       CASE WHEN sight_left = 9.9 THEN (CASE WHEN sight_right = 9.9 THEN NULL ELSE sight_right END)
            WHEN sight_right = 9.9 THEN sight_left ELSE least(sight_left, sight_right) END AS sight_min,
       CASE WHEN sight_left = 9.9 THEN (CASE WHEN sight_right = 9.9 THEN NULL ELSE sight_right END)
            WHEN sight_right = 9.9 THEN sight_left ELSE greatest(sight_left, sight_right) END AS sight_max
FROM health_checks
"""

IMPUTE_MEDIAN_SQL = """
WITH m AS (SELECT quantile_cont(systolic, 0.5) AS ms, quantile_cont(diastolic, 0.5) AS md
           FROM health_checks WHERE check_id % 5 <> 0)
SELECT check_id, coalesce(systolic, ms) AS systolic, coalesce(diastolic, md) AS diastolic,
       CAST(systolic IS NULL OR diastolic IS NULL AS INTEGER) AS was_missing
FROM health_checks, m
"""

ASSIGN_FOLDS_SQL = """
SELECT check_id, check_id % 5 = 0 AS is_test,
       CAST(ceil(5.0 * row_number() OVER (PARTITION BY smoker ORDER BY check_id)
                 / count(*) OVER (PARTITION BY smoker)) - 1 AS INTEGER) AS fold
FROM health_checks
"""

DROP_NOISY_SEGMENTS_SQL = """
SELECT check_id, smoker FROM health_checks
WHERE NOT coalesce(age >= 65 AND weight_kg <= 55, false) AND NOT coalesce(sight_left > 9, false)
"""

SPLIT_CANDIDATES_SQL = """
WITH l AS (
  SELECT gtp, smoker, c AS "column", v AS value FROM (
    UNPIVOT (SELECT gtp, smoker, CAST(age AS DOUBLE) AS age, height_cm, weight_kg, waist_cm, systolic, hemoglobin
             FROM health_checks)
    ON age, height_cm, weight_kg, waist_cm, systolic, hemoglobin INTO NAME c VALUE v)),
cd AS (
  SELECT "column", value,
         count(*) OVER (PARTITION BY "column" ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / count(*) OVER (PARTITION BY "column") AS share
  FROM l),
sh AS (SELECT unnest([0.05, 0.15, 0.25, 0.35, 0.45, 0.55, 0.65, 0.75, 0.85, 0.95]) AS s),
t AS (SELECT DISTINCT "column", (SELECT min(value) FROM cd WHERE cd."column" = c."column" AND cd.share >= sh.s) AS threshold
      FROM (SELECT DISTINCT "column" FROM l) c, sh),
sides AS (
  SELECT t."column", t.threshold, CASE WHEN l.value <= t.threshold THEN 'le' ELSE 'gt' END AS side, l.gtp, l.smoker
  FROM t JOIN l ON l."column" = t."column"),
r AS (
  SELECT *, rank() OVER (PARTITION BY "column", threshold, side ORDER BY gtp) AS lo,
         count(*) OVER (PARTITION BY "column", threshold, side, gtp) AS ties
  FROM sides),
g AS (
  SELECT "column", threshold, side, count(*) AS n, count(*) FILTER (WHERE smoker = 1) AS p,
         count(*) FILTER (WHERE smoker = 0) AS q,
         sum(CASE WHEN smoker = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rs
  FROM r GROUP BY ALL)
SELECT "column", threshold, side, n, CASE WHEN p > 0 AND q > 0 THEN (rs - p * (p + 1) / 2.0) / (p * q) END AS auc
FROM g
"""
