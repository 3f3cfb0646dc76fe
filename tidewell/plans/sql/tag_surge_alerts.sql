WITH first_use AS (
  SELECT tag, date_trunc('hour', arrival_ts) AS hour_start, user_id, min(seq) AS seq
  FROM (SELECT seq, arrival_ts, user_id, unnest(tags) AS tag FROM ({{tweets}})) GROUP BY ALL
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY tag, hour_start ORDER BY seq) AS user_count FROM first_use)
SELECT seq, tag, hour_start, user_id, user_count FROM numbered WHERE user_count % 3 = 0
