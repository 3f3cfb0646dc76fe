WITH h AS (
  SELECT date_trunc('hour', created_at) AS hour_start, user_id, count(*) AS tweet_count FROM ({{tweets}}) GROUP BY ALL
)
SELECT hour_start, user_id, tweet_count, 'Tweet champion is ' || user_id || ' with ' || tweet_count || ' tweets' AS message
FROM h QUALIFY rank() OVER (PARTITION BY hour_start ORDER BY tweet_count DESC) = 1
