WITH v AS ({{valid_persons}}),
b AS (SELECT last_name, arg_max(seq, (CAST(age AS HUGEINT) << 64) - seq) AS seq FROM v GROUP BY last_name)
SELECT b.last_name, b.seq, v.first_name, v.age FROM b JOIN v USING (seq)
