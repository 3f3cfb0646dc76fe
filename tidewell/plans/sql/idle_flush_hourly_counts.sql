WITH t AS (
  SELECT *, date_trunc('hour', created_at) AS hour_start, date_trunc('hour', created_at) + INTERVAL 1 HOUR AS hour_end,
    coalesce(arrival_ts - lag(arrival_ts) OVER (PARTITION BY user_id ORDER BY seq) > INTERVAL 900 SECOND, false) AS quiet
  FROM ({{tweets}})
),
s AS (SELECT *, count(*) FILTER (WHERE quiet) OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS stretch FROM t),
i AS (SELECT user_id, stretch, max(arrival_ts) + INTERVAL 900 SECOND AS idle_at FROM s GROUP BY user_id, stretch),
ends AS (SELECT DISTINCT hour_end FROM t),
p AS (
  SELECT hour_end, min(arrival_ts) AS passed_at
  FROM ends LEFT JOIN (SELECT created_at, arrival_ts FROM t) AS later ON later.created_at >= ends.hour_end + INTERVAL 10 SECOND
  GROUP BY hour_end
)
SELECT user_id, hour_start, hour_end, count(*) AS tweet_count, min(arrival_ts) AS first_arrival,
  CASE WHEN late THEN max(arrival_ts) ELSE least(idle_at, passed_at) END AS closed_at,
  CASE WHEN late THEN 'late' WHEN passed_at IS NULL OR idle_at < passed_at THEN 'idle' ELSE 'watermark' END AS closed_by
FROM (SELECT *, coalesce(arrival_ts > passed_at, false) AS late FROM s JOIN i USING (user_id, stretch) JOIN p USING (hour_end))
GROUP BY user_id, hour_start, hour_end, late, stretch, idle_at, passed_at
