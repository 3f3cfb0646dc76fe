SELECT seq, source_id, f1, f2, f3 FROM ({{tweet_lines}}) WHERE NOT skipped AND well_formed
