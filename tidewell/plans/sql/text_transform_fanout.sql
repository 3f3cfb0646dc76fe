WITH l AS (SELECT seq, line, regexp_extract_all(line, '(?s).') AS cps FROM ({{distinct_lines}}))
SELECT 'map' AS branch, seq, 0 AS pos, array_to_string(list_reverse(cps), '') AS value FROM l
UNION ALL
SELECT 'filter', seq, 0, line FROM l WHERE contains(line, 's')
UNION ALL
SELECT 'flatmap', seq, 0, line FROM l WHERE line = 'send'
UNION ALL
SELECT 'flatmap', seq, CAST(i - 1 AS INTEGER), cps[i] FROM l, LATERAL (SELECT unnest(generate_series(1, len(cps))) AS i) WHERE line <> 'send'
UNION ALL
SELECT 'process', seq, 0,
  CASE WHEN len(cps) = 0 THEN '' WHEN length(upper(cps[1])) = 1 THEN upper(cps[1]) || array_to_string(cps[2:], '')
       ELSE line END
FROM l
UNION ALL
SELECT 'transform', seq, 0, array_to_string(list_reverse(cps), '') FROM l
