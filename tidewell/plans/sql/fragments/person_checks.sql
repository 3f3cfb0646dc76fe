SELECT seq, source_id, batch_id, arrival_ts, first_name, last_name, age, error FROM (
  SELECT *,
    CASE
      WHEN line IS NULL OR len(f) <> 3 THEN 'field_count'
      WHEN a IS NULL THEN 'age_not_integer'
      WHEN f1 = '' THEN 'blank_first_name'
      WHEN f2 = '' THEN 'blank_last_name'
      WHEN a < 0 THEN 'negative_age'
      WHEN a >= 200 THEN 'age_too_old'
    END AS error,
    CASE WHEN error IS NULL THEN f1 END AS first_name,
    CASE WHEN error IS NULL THEN f2 END AS last_name,
    CASE WHEN error IS NULL THEN a END AS age
  FROM (
    SELECT *, CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS a
    FROM (
      SELECT *,
        regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
        regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
        -- non-ASCII ages in the feeds use full-width digits; read them by value
        translate(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '０１２３４５６７８９', '0123456789') AS f3
      FROM (
        SELECT seq, source_id, batch_id, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, line,
               string_split(regexp_replace(line, ',+$', ''), ',') AS f
        FROM (SELECT DISTINCT ON (seq) * FROM person_feed)
      )
    )
  )
)
