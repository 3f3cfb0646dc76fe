WITH w AS (SELECT *, make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 10000000) AS window_start FROM ({{tweets}}))
SELECT user_id, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS tweet_count
FROM w GROUP BY user_id, window_start
