SELECT seq, 'Received socket data ' || line AS message FROM ({{distinct_lines}})
