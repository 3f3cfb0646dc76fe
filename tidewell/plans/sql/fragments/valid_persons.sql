SELECT seq, source_id, batch_id, arrival_ts, first_name, last_name, age
FROM ({{person_checks}})
WHERE error IS NULL AND NOT (first_name = 'Unknown' AND last_name = 'Unknown' AND age = 0)
