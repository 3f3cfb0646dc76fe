-- the exact value, which is within any relative bound
SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS tweets, CAST(count(DISTINCT user_id) AS DOUBLE) AS distinct_users
FROM ({{tweets}}) GROUP BY date_trunc('hour', created_at)
