SELECT seq, source_id, batch_id, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, line
FROM (SELECT DISTINCT ON (seq) * FROM text_feed)
WHERE line IS NOT NULL
