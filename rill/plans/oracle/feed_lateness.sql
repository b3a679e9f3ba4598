WITH timed AS (
  SELECT seq, ingest_ts AS ts, epoch_us(ingest_ts) // 1000 AS ms FROM access_log_lines WHERE ingest_ts IS NOT NULL
),
running AS (
  SELECT ts, ms,
         max(ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM timed
),
behind AS (
  SELECT ts, greatest(coalesce(prior - ms, 0), 0) AS behind_ms FROM running
)
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS lines,
       count(*) FILTER (WHERE behind_ms <= 0) AS in_order,
       count(*) FILTER (WHERE behind_ms > 0 AND behind_ms <= 3500) AS behind_3500ms,
       count(*) FILTER (WHERE behind_ms > 3500 AND behind_ms <= 60000) AS behind_1min,
       count(*) FILTER (WHERE behind_ms > 60000 AND behind_ms <= 3600000) AS behind_1h,
       count(*) FILTER (WHERE behind_ms > 3600000) AS behind_more,
       max(behind_ms) AS max_behind_ms
FROM behind GROUP BY 1
