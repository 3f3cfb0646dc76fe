SELECT c.source_id, s.source_name, CAST(c.arrival_ts AS DATE) AS arrival_day, c.error, count(DISTINCT c.seq) AS rejected
FROM ({{person_checks}}) AS c LEFT JOIN feed_sources AS s USING (source_id)
WHERE c.error IS NOT NULL
GROUP BY c.source_id, s.source_name, CAST(c.arrival_ts AS DATE), c.error
