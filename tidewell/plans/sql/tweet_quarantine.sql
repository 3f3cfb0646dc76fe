SELECT seq, source_id, file_name, line_no, line, reason FROM ({{tweet_lines}}) WHERE kind = 'quarantine'
