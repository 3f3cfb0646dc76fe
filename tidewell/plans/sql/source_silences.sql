WITH a AS (
  SELECT source_id, arrival_ts FROM person_feed
  UNION ALL SELECT source_id, arrival_ts FROM text_feed
  UNION ALL SELECT source_id, arrival_ts FROM tweet_feed
),
g AS (SELECT source_id, lag(arrival_ts) OVER (PARTITION BY source_id ORDER BY arrival_ts) AS before, arrival_ts FROM a)
SELECT source_id, source_name, before AT TIME ZONE 'UTC' AS silence_start, arrival_ts AT TIME ZONE 'UTC' AS silence_end
FROM g JOIN feed_sources USING (source_id)
WHERE arrival_ts - before > INTERVAL 1 MINUTE
