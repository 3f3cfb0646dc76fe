SELECT seq, last_name, CASE WHEN substring(last_name, 1, 1) IN ('a', 'A') THEN 0 ELSE 1 END AS shard
FROM ({{valid_persons}})
