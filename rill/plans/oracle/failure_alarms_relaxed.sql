WITH {{access_parsed}}, {{pairwise_counts}}, {{relaxed_alarms}}
SELECT * FROM alarms
