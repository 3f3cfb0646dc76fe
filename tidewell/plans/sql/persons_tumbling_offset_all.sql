-- hour windows starting ten minutes past each hour: shift by 10 min, bucket, shift back
WITH v AS (
  SELECT *, make_timestamp(
    epoch_us(arrival_ts) - ((epoch_us(arrival_ts) - 600000000) % 3600000000 + 3600000000) % 3600000000) AS window_start
  FROM ({{valid_persons}})
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS person_count,
  string_agg(first_name, '-->' ORDER BY seq) AS first_names,
  string_agg(last_name, '-->' ORDER BY seq) AS last_names,
  CAST(sum(age) AS BIGINT) AS age_sum
FROM v GROUP BY window_start
