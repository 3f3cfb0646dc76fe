SELECT l.seq, l.source_id, s.port, 'I am ' || s.port || ' message: ' || l.line AS message
FROM ({{distinct_lines}}) AS l JOIN feed_sources AS s USING (source_id)
WHERE s.source_name IN ('lines-a', 'lines-b')
