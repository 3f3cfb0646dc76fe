WITH v AS (
  SELECT *, make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 5000000) AS window_start
  FROM ({{valid_persons}})
  WHERE NOT (first_name = 'Duncan' AND last_name = 'Macleod')
)
SELECT last_name, window_start, window_start + INTERVAL 5 SECOND AS window_end, CAST(sum(age) AS BIGINT) AS age_sum,
  'Persons with last name ''' || last_name || ''' has ' || CAST(sum(age) AS BIGINT) || ' sum of ages' AS message
FROM v GROUP BY last_name, window_start
