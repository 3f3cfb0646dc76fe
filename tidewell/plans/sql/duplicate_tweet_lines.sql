SELECT seq, file_name, line_no, first_line_no FROM (
  SELECT seq, file_name, line_no, min(line_no) OVER (PARTITION BY file_name, line) AS first_line_no FROM tweet_feed
) WHERE line_no > first_line_no
