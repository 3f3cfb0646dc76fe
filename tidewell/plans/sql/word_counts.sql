SELECT word, count(*) AS uses
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM ({{distinct_lines}}))
WHERE word <> '' GROUP BY word
