"""Reference SQL (DuckDB dialect) for the game-log jobs."""

CLEAN_LOG = """
clean AS (
  SELECT trim(string_split(user_ref, '- ')[-1]) AS user_id,
         timezone('UTC', try_strptime(replace(time, '[', ''), '%Y-%m-%d %H:%M:%S')) AS ts,
         stake, win, region
  FROM game_log
  WHERE user_ref <> '#error' AND try_strptime(replace(time, '[', ''), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
"""

CLEAN_EVENT_LOG_SQL = "WITH " + CLEAN_LOG + "SELECT * FROM clean"

NET_OUTCOMES_SQL = "WITH " + CLEAN_LOG + """,
b AS (SELECT user_id, coalesce(win, 0) AS w, coalesce(win, 0) - stake AS net FROM clean WHERE stake > 0),
u AS (SELECT user_id, sum(net) AS s FROM b GROUP BY user_id)
SELECT count(*) AS bets, count(*) FILTER (WHERE w > 0) / count(*) AS win_share,
       avg(net) FILTER (WHERE net > 0) AS mean_gain, avg(net) FILTER (WHERE net < 0) AS mean_loss,
       (SELECT quantile_cont(s, 0.5) FROM u) AS median_user_net
FROM b
"""

CONVERSION_LAG_SQL = "WITH " + CLEAN_LOG + """,
f AS (SELECT user_id, min(ts) FILTER (WHERE stake > 0) AS first_bet,
             min(ts) FILTER (WHERE stake IS NULL OR stake = 0) AS first_visit FROM clean GROUP BY user_id)
SELECT f.user_id, f.first_visit, f.first_bet,
       (SELECT count(*) FROM clean c WHERE c.user_id = f.user_id AND (c.stake IS NULL OR c.stake = 0)
          AND c.ts < f.first_bet) AS visits_before,
       CAST(trunc(epoch_us(f.first_bet) / 1e6 - epoch_us(f.first_visit) / 1e6) AS BIGINT) AS lag_seconds
FROM f WHERE f.first_bet IS NOT NULL
"""

REGION_SPREAD_SQL = "WITH " + CLEAN_LOG + """,
r AS (SELECT region, count(*) AS rows, avg(stake) FILTER (WHERE stake > 0) AS mean_stake FROM clean GROUP BY region)
SELECT region, rows, mean_stake, (SELECT max(mean_stake) / min(mean_stake) FROM r) AS spread FROM r
"""

TIME_PROFILE_SQL = "WITH " + CLEAN_LOG + """
SELECT 'month' AS dimension, CAST(month(ts) AS INTEGER) AS value, count(*) AS n FROM clean GROUP BY 2
UNION ALL SELECT 'hour', CAST(hour(ts) AS INTEGER), count(*) FROM clean GROUP BY 2
UNION ALL SELECT 'weekend', CASE WHEN dayofweek(ts) IN (0, 6) THEN 1 ELSE 0 END, count(*) FROM clean GROUP BY 2
UNION ALL SELECT 'part', CAST(floor(hour(ts) / 6) AS INTEGER), count(*) FROM clean GROUP BY 2
"""
