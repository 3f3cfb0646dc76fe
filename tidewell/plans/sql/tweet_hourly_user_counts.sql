SELECT user_id, date_trunc('hour', created_at) AS hour_start, date_trunc('hour', created_at) + INTERVAL 1 HOUR AS hour_end,
  count(*) AS tweet_count
FROM ({{tweets}}) GROUP BY user_id, date_trunc('hour', created_at)
