WITH {{access_parsed}}, {{pairwise_counts}}
SELECT package, window_start, window_end, time_ms, success, failure
FROM pairwise WHERE success < failure
