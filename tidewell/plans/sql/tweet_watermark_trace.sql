SELECT seq, user_id, created_at, date_trunc('minute', created_at) AS window_start,
       date_trunc('minute', created_at) + INTERVAL 1 MINUTE AS window_end,
       prior_max - INTERVAL 10 SECOND AS watermark_ts,
       prior_max IS NULL OR date_trunc('minute', created_at) + INTERVAL 1 MINUTE > prior_max - INTERVAL 10 SECOND AS kept
FROM ({{tweets_prior}})
