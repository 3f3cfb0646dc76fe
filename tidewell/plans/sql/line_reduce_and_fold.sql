WITH n AS (SELECT seq, line, row_number() OVER (PARTITION BY line ORDER BY seq) AS k FROM ({{distinct_lines}}))
SELECT seq, line, repeat(line, CAST(k AS INTEGER)) AS reduced,
  'Value chain:' || repeat(' --> ' || line, CAST(k AS INTEGER)) AS folded
FROM n
