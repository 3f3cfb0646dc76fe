WITH h AS (
  SELECT user_id, date_trunc('hour', created_at) AS hour_start, count(*) AS tweet_count FROM ({{tweets}}) GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY tweet_count DESC, hour_start) AS rk FROM h)
SELECT user_id, hour_start, hour_start + INTERVAL 1 HOUR AS hour_end, tweet_count FROM r WHERE rk = 1
