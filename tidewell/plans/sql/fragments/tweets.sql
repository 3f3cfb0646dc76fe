SELECT seq, source_id, file_name, line_no, arrival_ts, f1 AS user_id, created_at,
  list_filter(string_split(f3, '#'), lambda x: regexp_matches(x, '[^\x00-\x20]')) AS tags
FROM ({{tweet_lines}}) WHERE kind = 'tweet'
