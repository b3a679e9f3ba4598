WITH rows AS (
  SELECT "user", (epoch_us(ts) // 1000 // 86400000) * 86400000 AS ws, CAST(byte_diff AS BIGINT) AS d,
         coalesce(is_bot, false) AS bot
  FROM edits WHERE "user" IS NOT NULL AND ts IS NOT NULL
)
SELECT "user",
       to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 86400000) AS window_end,
       count(*) AS edits,
       count(*) FILTER (WHERE bot) AS bot_edits,
       CAST(coalesce(sum(d), 0) AS BIGINT) AS net_bytes,
       CAST(coalesce(sum(d) FILTER (WHERE d > 0), 0) AS BIGINT) AS bytes_added,
       CAST(coalesce(sum(-d) FILTER (WHERE d < 0), 0) AS BIGINT) AS bytes_removed,
       arg_max(d, (abs(d), -d)) FILTER (WHERE d IS NOT NULL) AS largest_change
FROM rows GROUP BY "user", ws
