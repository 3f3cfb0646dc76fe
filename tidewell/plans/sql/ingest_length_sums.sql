WITH w AS (SELECT *, make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 10000000) AS window_start FROM ({{distinct_lines}}))
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, CAST(sum(length(line)) AS BIGINT) AS length_sum
FROM w GROUP BY window_start
