WITH h AS (
  SELECT user_id, date_trunc('hour', created_at) AS hour_start, count(*) AS tweet_count
  FROM ({{tweets_prior}})
  WHERE prior_max IS NULL OR date_trunc('hour', created_at) + INTERVAL 1 HOUR > prior_max - INTERVAL 10 SECOND
  GROUP BY ALL
),
r AS (
  SELECT *, CAST(hour_start AS DATE) AS day,
    row_number() OVER (PARTITION BY user_id, CAST(hour_start AS DATE) ORDER BY tweet_count DESC, hour_start) AS rk
  FROM h
)
SELECT user_id, day, hour_start, hour_start + INTERVAL 1 HOUR AS hour_end, tweet_count FROM r WHERE rk = 1
