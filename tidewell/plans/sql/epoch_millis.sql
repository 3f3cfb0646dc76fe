-- milliseconds rounded down: integer division of the microseconds
SELECT seq, epoch_us(created_at) // 1000 AS created_at_ms, epoch_us(arrival_ts) // 1000 AS arrival_ms FROM ({{tweets}})
