-- each person is in the window starting at its 15 s bucket and in the one 15 s before
WITH v AS (
  SELECT *, epoch_us(arrival_ts) - epoch_us(arrival_ts) % 15000000 AS b FROM ({{valid_persons}})
),
w AS (
  SELECT v.*, make_timestamp(b - k * 15000000) AS window_start FROM v, (VALUES (0), (1)) AS t(k)
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, count(*) AS person_count,
  string_agg(first_name, '-->' ORDER BY seq) AS first_names,
  string_agg(last_name, '-->' ORDER BY seq) AS last_names,
  CAST(sum(age) AS BIGINT) AS age_sum
FROM w GROUP BY window_start
