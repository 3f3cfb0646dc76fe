WITH p AS (SELECT seq, line, substring(line, 1, 2) AS prefix, length(line) AS len FROM ({{distinct_lines}})),
b AS (SELECT prefix, arg_max(seq, (CAST(len AS HUGEINT) << 64) - seq) AS seq FROM p GROUP BY prefix)
SELECT b.prefix, b.seq, p.line, CAST(p.len AS INTEGER) AS length FROM b JOIN p USING (seq)
