totals AS (
  SELECT "user",
         to_timestamp(0) + to_milliseconds(ws) AS window_start,
         to_timestamp(0) + to_milliseconds(ws + 3000) AS window_end,
         CAST(sum(byte_diff) AS BIGINT) AS byte_diff
  FROM (SELECT "user", byte_diff, (epoch_us(ts) // 1000 // 3000) * 3000 AS ws
        FROM edits WHERE "user" IS NOT NULL AND byte_diff IS NOT NULL AND ts IS NOT NULL)
  GROUP BY "user", ws
)
