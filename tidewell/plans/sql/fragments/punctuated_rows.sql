SELECT *, watermark_ts IS NOT NULL AND window_start + INTERVAL 10 SECOND <= watermark_ts AS late
FROM (
  SELECT *, max(marker_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ts
  FROM ({{clock_lines}})
)
