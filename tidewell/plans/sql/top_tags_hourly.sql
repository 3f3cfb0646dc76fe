WITH t AS (SELECT date_trunc('hour', created_at) AS hour_start, unnest(tags) AS tag FROM ({{tweets}})),
u AS (SELECT hour_start, tag, count(*) AS uses FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY uses DESC, tag COLLATE "binary") AS tag_rank FROM u)
SELECT hour_start, CAST(tag_rank AS INTEGER) AS tag_rank, tag, uses FROM r WHERE tag_rank <= 10
