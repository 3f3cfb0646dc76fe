SELECT seq,
  CASE split_part(line, ' ', 1) WHEN 'hello' THEN 'hello' WHEN 'hi' THEN 'hi' ELSE 'other' END AS route,
  line
FROM ({{distinct_lines}})
WHERE NOT regexp_full_match(line, ' +')
