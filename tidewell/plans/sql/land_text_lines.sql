SELECT t.seq, t.source_id, s.source_name, t.batch_id, t.arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, t.line
FROM (SELECT DISTINCT ON (seq) * FROM text_feed) AS t LEFT JOIN feed_sources AS s USING (source_id)
