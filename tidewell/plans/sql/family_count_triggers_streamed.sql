SELECT * EXCLUDE (message) FROM ({{family_count_triggers}})
