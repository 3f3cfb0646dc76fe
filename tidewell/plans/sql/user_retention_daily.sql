WITH active AS (SELECT DISTINCT user_id, CAST(created_at AS DATE) AS day FROM ({{tweets}})),
joined AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM active),
r AS (SELECT first_day, CAST(day - first_day AS INTEGER) AS days_since, count(*) AS active_users FROM joined GROUP BY ALL)
SELECT *, max(active_users) OVER (PARTITION BY first_day) AS joined_users, active_users / joined_users AS retention FROM r
