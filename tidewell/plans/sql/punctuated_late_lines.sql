SELECT seq, arrival_ts, window_start, watermark_ts, CAST(length(line) AS INTEGER) AS length
FROM ({{punctuated_rows}}) WHERE late
