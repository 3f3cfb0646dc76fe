WITH r AS ({{punctuated_rows}}),
final AS (SELECT max(marker_ts) AS wm FROM r)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, CAST(sum(length(line)) AS BIGINT) AS length_sum,
  coalesce(any_value(final.wm) >= window_start + INTERVAL 10 SECOND, false) AS closed
FROM r, final WHERE NOT late GROUP BY window_start
