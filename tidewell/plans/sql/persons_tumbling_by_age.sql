SELECT age, window_start, window_start + INTERVAL 30 SECOND AS window_end, count(*) AS person_count,
  string_agg(first_name, '-->' ORDER BY seq) AS first_names,
  string_agg(last_name, '-->' ORDER BY seq) AS last_names
FROM ({{valid_windows_30s}})
GROUP BY age, window_start
