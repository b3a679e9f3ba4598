WITH {{access_parsed}}, {{log_time_downloads}}
SELECT package,
       to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 10000) AS window_end,
       arg_min(ms, (seq, ms)) AS time_ms,
       CAST(sum(success) AS BIGINT) AS success,
       CAST(sum(failure) AS BIGINT) AS failure
FROM (SELECT *, (ms // 10000) * 10000 AS ws FROM counted)
GROUP BY package, ws
