-- exact counts of every tag with at least 1% of its day's tag uses
WITH t AS (SELECT CAST(created_at AS DATE) AS event_day, unnest(tags) AS tag FROM ({{tweets}})),
u AS (SELECT event_day, tag, count(*) AS uses FROM t GROUP BY ALL),
d AS (SELECT event_day, sum(uses) AS total FROM u GROUP BY event_day)
SELECT event_day, tag, CAST(uses AS DOUBLE) AS uses FROM u JOIN d USING (event_day) WHERE uses >= total * 0.01
