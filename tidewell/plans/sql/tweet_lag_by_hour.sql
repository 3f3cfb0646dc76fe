WITH t AS (
  SELECT source_id, date_trunc('hour', arrival_ts) AS hour_start,
    (epoch_us(arrival_ts) - epoch_us(created_at)) / 1000000.0 AS lag
  FROM ({{tweets}})
)
SELECT source_id, hour_start, count(*) AS tweets, max(lag) AS max_lag_seconds, count(*) FILTER (WHERE lag > 10) AS over_10s
FROM t GROUP BY source_id, hour_start
