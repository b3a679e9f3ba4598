WITH {{access_parsed}}, {{pairwise_counts}}, {{relaxed_alarms}}
SELECT CAST(json_object('time', time_ms, 'package', package, 'failureRate', failure_rate_int) AS VARCHAR) AS value
FROM alarms
