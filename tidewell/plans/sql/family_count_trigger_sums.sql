{{family_count_triggers}}
