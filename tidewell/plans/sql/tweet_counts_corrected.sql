WITH t AS (
  SELECT user_id, date_trunc('hour', created_at) AS hour_start,
    prior_max IS NOT NULL AND date_trunc('hour', created_at) + INTERVAL 1 HOUR <= prior_max - INTERVAL 10 SECOND AS late
  FROM ({{tweets_prior}})
)
SELECT user_id, hour_start, count(*) FILTER (NOT late) AS on_time_count, count(*) FILTER (late) AS late_count, count(*) AS tweet_count
FROM t GROUP BY ALL
