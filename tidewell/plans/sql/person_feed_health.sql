WITH c AS ({{person_checks}}),
copies AS (SELECT seq, count(*) AS n, bool_or(line IS NULL) AS lost FROM person_feed GROUP BY seq)
SELECT c.source_id, s.source_name, CAST(c.arrival_ts AS DATE) AS arrival_day,
  CAST(sum(copies.n) AS BIGINT) AS lines,
  count(*) AS deliveries,
  CAST(sum(copies.n) - count(*) AS BIGINT) AS redelivered,
  count(*) FILTER (WHERE copies.lost) AS lost_payloads,
  count(*) FILTER (WHERE c.error IS NULL AND NOT (c.first_name = 'Unknown' AND c.last_name = 'Unknown' AND c.age = 0)) AS valid,
  count(*) FILTER (WHERE c.error IS NULL AND c.first_name = 'Unknown' AND c.last_name = 'Unknown' AND c.age = 0) AS placeholders,
  count(*) FILTER (WHERE c.error IS NOT NULL) AS rejected
FROM c JOIN copies USING (seq) LEFT JOIN feed_sources AS s ON s.source_id = c.source_id
GROUP BY c.source_id, s.source_name, CAST(c.arrival_ts AS DATE)
