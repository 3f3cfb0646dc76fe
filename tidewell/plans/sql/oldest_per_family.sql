WITH v AS ({{valid_persons}}),
r AS (
  SELECT seq, last_name,
    arg_max(seq, (CAST(age AS HUGEINT) << 64) - seq)
      OVER (PARTITION BY last_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS winner_seq
  FROM v
)
SELECT r.seq, r.last_name, r.winner_seq, w.first_name, w.age
FROM r JOIN v AS w ON w.seq = r.winner_seq
