WITH t AS (SELECT * FROM ({{tweets}})),
uses AS (SELECT user_id, tag, count(*) AS n FROM (SELECT user_id, unnest(tags) AS tag FROM t) GROUP BY ALL),
favourites AS (
  SELECT user_id, count(*) AS tag_count, first(tag ORDER BY n DESC, tag COLLATE "binary") AS favourite_tag FROM uses GROUP BY user_id
)
SELECT user_id, min(created_at) AS first_tweet, max(created_at) AS last_tweet, count(*) AS tweet_count,
  count(DISTINCT CAST(created_at AS DATE)) AS active_days, coalesce(any_value(tag_count), 0) AS tag_count,
  any_value(favourite_tag) AS favourite_tag
FROM t LEFT JOIN favourites USING (user_id) GROUP BY user_id
