WITH c AS ({{clock_lines}}),
b AS (SELECT batch_id, max(marker_ts) AS m FROM c GROUP BY batch_id),
wm AS (SELECT batch_id, max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ts FROM b)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, CAST(sum(length(line)) AS BIGINT) AS length_sum
FROM c JOIN wm USING (batch_id)
WHERE watermark_ts IS NULL OR window_start + INTERVAL 10 SECOND > watermark_ts
GROUP BY window_start
