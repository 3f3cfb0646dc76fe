SELECT *,
  CASE WHEN skipped THEN 'skipped' WHEN well_formed AND created_at IS NOT NULL THEN 'tweet' ELSE 'quarantine' END AS kind,
  CASE WHEN skipped OR (well_formed AND created_at IS NOT NULL) THEN NULL
       WHEN NOT well_formed THEN 'field_count' ELSE 'bad_time' END AS reason
FROM (
  SELECT *,
    CASE WHEN well_formed AND regexp_full_match(f2, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f2, '%Y-%m-%d %H:%M:%S') END AS created_at
  FROM (
    SELECT *, len(fields) = want AS well_formed, fields[1] AS f1, fields[2] AS f2, fields[3] AS f3
    FROM (
      SELECT t.seq, t.source_id, t.file_name, t.line_no, t.arrival_ts AT TIME ZONE 'UTC' AS arrival_ts, t.line,
        len(s.field_names) AS want,
        (s.skip_header AND t.line_no = 1) OR (s.comment_prefix IS NOT NULL AND starts_with(t.line, s.comment_prefix)) AS skipped,
        CASE WHEN s.quote_char IS NULL THEN string_split(t.line, s.field_delimiter)
        ELSE list_transform(
          -- every delimiter doubled and the line wrapped in delimiters, so each field is one
          -- "<d>field<d>" match; a quoted field must be followed by a delimiter to count as enclosed
          regexp_extract_all(
            s.field_delimiter || replace(t.line, s.field_delimiter, s.field_delimiter || s.field_delimiter) || s.field_delimiter,
            regexp_escape(s.field_delimiter) || '(' || regexp_escape(s.quote_char) || '[^' || regexp_escape(s.quote_char) || ']*'
              || regexp_escape(s.quote_char) || '|[^' || regexp_escape(s.field_delimiter) || ']*)' || regexp_escape(s.field_delimiter),
            1),
          lambda x: CASE WHEN regexp_full_match(x, regexp_escape(s.quote_char) || '[^' || regexp_escape(s.quote_char) || ']*' || regexp_escape(s.quote_char))
                    THEN replace(x[2:-2], s.field_delimiter || s.field_delimiter, s.field_delimiter)
                    ELSE x END)
        END AS fields
      FROM tweet_feed AS t JOIN feed_sources AS s USING (source_id)
    )
  )
)
