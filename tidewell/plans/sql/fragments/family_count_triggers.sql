WITH v AS (
  SELECT *, make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 20000000) AS window_start
  FROM ({{valid_persons}})
),
r AS (
  SELECT *, row_number() OVER w AS person_count, sum(age) OVER w AS age_sum
  FROM v WINDOW w AS (PARTITION BY last_name, window_start ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT last_name, window_start, window_start + INTERVAL 20 SECOND AS window_end, seq,
  CAST(person_count AS BIGINT) AS person_count, CAST(age_sum AS BIGINT) AS age_sum,
  'Summary age of ' || last_name || ' - ' || CAST(age_sum AS BIGINT) AS message
FROM r WHERE person_count % 2 = 0
