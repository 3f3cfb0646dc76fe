SELECT seq, user_id, created_at, date_trunc('hour', created_at) AS window_start, prior_max - INTERVAL 10 SECOND AS watermark_ts
FROM ({{tweets_prior}})
WHERE date_trunc('hour', created_at) + INTERVAL 1 HOUR <= prior_max - INTERVAL 10 SECOND
