WITH used AS (SELECT DISTINCT seq, unnest(tags) AS tag FROM ({{tweets}})),
n AS (SELECT tag, count(*) AS n FROM used GROUP BY tag),
pairs AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS tweet_count FROM used AS a JOIN used AS b ON a.seq = b.seq AND a.tag < b.tag GROUP BY ALL)
SELECT tag_a, tag_b, tweet_count, tweet_count / (a.n + b.n - tweet_count) AS similarity
FROM pairs JOIN n AS a ON a.tag = tag_a JOIN n AS b ON b.tag = tag_b
