WITH w AS (
  SELECT seq, string_split(regexp_replace(line, ' +$', ''), ' ') AS words
  FROM ({{distinct_lines}}) WHERE NOT regexp_full_match(line, ' +')
)
SELECT seq, CAST(i - 1 AS INTEGER) AS pos, words[i] AS word
FROM w, LATERAL (SELECT unnest(generate_series(1, len(words))) AS i)
