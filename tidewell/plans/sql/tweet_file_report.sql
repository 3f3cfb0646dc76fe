SELECT file_name, any_value(source_id) AS source_id, count(*) AS line_count,
  count(*) FILTER (WHERE kind = 'skipped') AS skipped,
  count(*) FILTER (WHERE kind = 'tweet') AS tweets,
  count(*) FILTER (WHERE kind = 'quarantine') AS quarantined,
  min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM ({{tweet_lines}}) GROUP BY file_name
