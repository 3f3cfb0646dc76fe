WITH deliveries AS (
  SELECT seq, any_value(source_id) AS source_id, CAST(any_value(arrival_ts) AT TIME ZONE 'UTC' AS DATE) AS arrival_day,
         count(*) AS copies, any_value(line) AS line, bool_or(line IS NULL) AS lost
  FROM text_feed GROUP BY seq
)
SELECT d.source_id, s.source_name, d.arrival_day,
  CAST(sum(d.copies) AS BIGINT) AS lines,
  count(*) AS deliveries,
  CAST(sum(d.copies) - count(*) AS BIGINT) AS redelivered,
  count(*) FILTER (WHERE d.lost) AS lost_payloads,
  count(*) FILTER (WHERE regexp_full_match(d.line, '[ \t\r\n]*')) AS blank_lines,
  CAST(sum(length(d.line)) AS BIGINT) AS chars,
  CAST(max(length(d.line)) AS INTEGER) AS longest
FROM deliveries AS d LEFT JOIN feed_sources AS s ON s.source_id = d.source_id
GROUP BY d.source_id, s.source_name, d.arrival_day
