-- the default source of the job: persons-a
SELECT DISTINCT ON (p.seq) p.seq, p.arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, p.line
FROM person_feed AS p JOIN feed_sources AS s USING (source_id)
WHERE s.source_name = 'persons-a' AND s.record_format = 'person_line'
