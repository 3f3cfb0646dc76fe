WITH uses AS (SELECT seq, created_at, user_id, unnest(tags) AS tag FROM ({{tweets}})),
f AS (
  SELECT *, CASE WHEN created_at - lag(created_at) OVER w <= INTERVAL 1 HOUR THEN 0 ELSE 1 END AS starts
  FROM uses WINDOW w AS (PARTITION BY tag ORDER BY created_at, seq)
),
e AS (SELECT *, sum(starts) OVER (PARTITION BY tag ORDER BY created_at, seq ROWS UNBOUNDED PRECEDING) AS episode FROM f)
SELECT tag, min(created_at) AS first_use, max(created_at) AS last_use, count(*) AS use_count, count(DISTINCT user_id) AS user_count,
  arg_min(user_id, (created_at, seq)) AS started_by
FROM e GROUP BY tag, episode
