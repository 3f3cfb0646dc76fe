WITH v AS ({{valid_persons}})
SELECT seq, last_name,
  first_value(first_name) OVER (PARTITION BY last_name ORDER BY seq) AS first_name,
  max(age) OVER w AS max_age,
  CAST(sum(age) OVER w AS BIGINT) AS age_sum
FROM v
WINDOW w AS (PARTITION BY last_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
