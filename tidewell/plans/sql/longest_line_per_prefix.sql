WITH p AS (SELECT seq, line, substring(line, 1, 2) AS prefix, length(line) AS len FROM ({{distinct_lines}})),
r AS (
  SELECT seq, prefix,
    arg_max(seq, (CAST(len AS HUGEINT) << 64) - seq)
      OVER (PARTITION BY prefix ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS winner_seq
  FROM p
)
SELECT r.seq, r.prefix, r.winner_seq, p.line, CAST(p.len AS INTEGER) AS length FROM r JOIN p ON p.seq = r.winner_seq
