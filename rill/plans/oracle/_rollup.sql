rollup AS (
  SELECT package,
         to_timestamp(0) + to_milliseconds(ws) AS window_start,
         to_timestamp(0) + to_milliseconds(ws + 60000) AS window_end,
         ws + CAST(sum(ms - ws) // count(*) AS BIGINT) AS mean_time_ms,
         CAST(sum(success) AS BIGINT) AS success,
         CAST(sum(failure) AS BIGINT) AS failure
  FROM (SELECT package, epoch_us(ts) // 1000 AS ms, (epoch_us(ts) // 1000 // 60000) * 60000 AS ws, success, failure
        FROM downloads WHERE parse_status <> 'reject' AND ts IS NOT NULL)
  GROUP BY package, ws
)
