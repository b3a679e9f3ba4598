WITH {{access_parsed}},
counted AS (
  SELECT package, seq, epoch_us(ts) // 1000 AS ms, success, failure
  FROM downloads WHERE parse_status <> 'reject' AND ts IS NOT NULL
),
bucketed AS (SELECT *, (ms // 10000) * 10000 AS ws FROM counted)
SELECT package,
       to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 10000) AS window_end,
       arg_min(ms, (seq, ms)) AS time_ms,
       CAST(sum(success) AS BIGINT) AS success,
       CAST(sum(failure) AS BIGINT) AS failure
FROM bucketed
GROUP BY package, ws
