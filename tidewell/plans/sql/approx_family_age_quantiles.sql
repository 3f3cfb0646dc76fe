-- exact quantiles: the age at rank ceil(q * persons) of the family's sorted ages
WITH r AS (
  SELECT last_name, age,
    row_number() OVER (PARTITION BY last_name ORDER BY age) AS rk,
    count(*) OVER (PARTITION BY last_name) AS persons
  FROM ({{valid_persons}})
)
SELECT last_name, CAST(any_value(persons) AS BIGINT) AS persons,
  max(CASE WHEN rk = (persons + 1) // 2 THEN age END) AS age_median,
  max(CASE WHEN rk = (9 * persons + 9) // 10 THEN age END) AS age_p90
FROM r GROUP BY last_name
