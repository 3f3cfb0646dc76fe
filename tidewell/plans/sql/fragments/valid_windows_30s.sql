SELECT *, make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 30000000) AS window_start
FROM ({{valid_persons}})
