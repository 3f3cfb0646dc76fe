SELECT seq, source_id, arrival_ts, user_id, created_at, tags FROM ({{tweets}})
QUALIFY row_number() OVER (PARTITION BY user_id, created_at, tags ORDER BY seq) = 1
