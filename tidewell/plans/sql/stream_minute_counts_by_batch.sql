WITH t AS (SELECT *, date_trunc('hour', arrival_ts) AS batch_hour, date_trunc('minute', created_at) AS window_start FROM ({{tweets}})),
b AS (SELECT batch_hour, max(created_at) AS m FROM t GROUP BY batch_hour),
wm AS (SELECT batch_hour, max(m) OVER (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark_ts FROM b)
SELECT user_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS tweet_count
FROM t JOIN wm USING (batch_hour)
WHERE watermark_ts IS NULL OR window_start + INTERVAL 1 MINUTE > watermark_ts
GROUP BY user_id, window_start
