counted AS (
  SELECT package, seq, epoch_us(ts) // 1000 AS ms, success, failure
  FROM downloads WHERE parse_status <> 'reject' AND ts IS NOT NULL
),
pairwise AS (
  SELECT package, ws,
         to_timestamp(0) + to_milliseconds(ws) AS window_start,
         to_timestamp(0) + to_milliseconds(ws + 10000) AS window_end,
         list_reduce(list(ms ORDER BY seq, ms), lambda a, x: (a + x) // 2) AS time_ms,
         CAST(sum(success) AS BIGINT) AS success,
         CAST(sum(failure) AS BIGINT) AS failure
  FROM (SELECT *, (ms // 10000) * 10000 AS ws FROM counted)
  GROUP BY package, ws
)
