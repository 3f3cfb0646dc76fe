SELECT l.*,
  CASE WHEN regexp_full_match(l.line, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(l.line, '%d-%m-%Y %H:%M:%S') END AS marker_ts,
  make_timestamp(epoch_us(l.arrival_ts) - epoch_us(l.arrival_ts) % 10000000) AS window_start
FROM ({{distinct_lines}}) AS l JOIN feed_sources AS s USING (source_id)
WHERE s.source_name = 'lines-clock'
