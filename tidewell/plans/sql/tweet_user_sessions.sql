WITH f AS (
  SELECT user_id, created_at,
    CASE WHEN lag(created_at) OVER w IS NULL OR created_at - lag(created_at) OVER w > INTERVAL 1 MINUTE THEN 1 ELSE 0 END AS starts
  FROM ({{tweets}}) WINDOW w AS (PARTITION BY user_id ORDER BY created_at, seq)
),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS session FROM f)
SELECT user_id, min(created_at) AS session_start, max(created_at) + INTERVAL 1 MINUTE AS session_end, count(*) AS tweet_count
FROM s GROUP BY user_id, session
