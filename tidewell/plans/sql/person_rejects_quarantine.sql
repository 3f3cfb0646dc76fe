SELECT c.seq, c.source_id, c.batch_id, c.arrival_ts, f.line, c.error
FROM ({{person_checks}}) AS c
JOIN (SELECT DISTINCT ON (seq) seq, line FROM person_feed) AS f USING (seq)
WHERE c.error IS NOT NULL
