WITH {{access_parsed}}, {{pairwise_counts}}, {{relaxed_alarms}}
SELECT package, count(*) AS alarms, count(*) + 1 AS failing_windows,
       min(first_window_start) AS first_alarm_start, max(first_window_start) AS last_alarm_start
FROM alarms GROUP BY package
