WITH {{access_parsed}}, {{pairwise_counts}}
SELECT CAST(json_object('time', time_ms, 'package', package, 'success', success, 'failure', failure) AS VARCHAR) AS value
FROM pairwise
