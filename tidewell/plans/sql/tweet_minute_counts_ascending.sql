WITH w AS (SELECT *, date_trunc('minute', created_at) AS window_start FROM ({{tweets_prior}}))
SELECT user_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS tweet_count
FROM w WHERE prior_max IS NULL OR window_start + INTERVAL 1 MINUTE > prior_max
GROUP BY user_id, window_start
