SELECT seq, marker_ts IS NOT NULL AS is_marker, marker_ts,
  max(marker_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark_ts
FROM ({{clock_lines}})
