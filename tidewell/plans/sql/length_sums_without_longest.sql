WITH l AS (
  SELECT seq, source_id, length(line) AS length, time_bucket(INTERVAL 10 SECOND, arrival_ts) AS window_start
  FROM ({{distinct_lines}})
),
r AS (SELECT *, row_number() OVER (PARTITION BY source_id, window_start ORDER BY length DESC, seq) AS rk FROM l)
SELECT source_id, window_start, window_start + INTERVAL 10 SECOND AS window_end,
  min(seq) FILTER (WHERE rk = 1) AS evicted_seq,
  count(*) - 1 AS line_count,
  CAST(sum(length) FILTER (WHERE rk > 1) AS BIGINT) AS length_sum
FROM r GROUP BY source_id, window_start HAVING count(*) > 1
