WITH {{served}},
slots AS (
  SELECT day, slot, coalesce(sum(bytes), 0)::BIGINT AS bytes
  FROM (SELECT DISTINCT day FROM served)
  CROSS JOIN (SELECT unnest(range(288)) AS slot)
  LEFT JOIN (SELECT day, epoch(ts)::BIGINT % 86400 // 300 AS slot, bytes FROM
             (SELECT day, date_trunc('second', ts) AS ts, bytes FROM served)) USING (day, slot)
  GROUP BY day, slot
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY bytes, slot) AS place,
         row_number() OVER (PARTITION BY day ORDER BY bytes DESC, slot) AS peak FROM slots
)
SELECT day, sum(bytes)::BIGINT AS bytes,
       min(day::TIMESTAMPTZ + to_seconds(slot * 300)) FILTER (WHERE peak = 1) AS peak_start,
       max(bytes) AS peak_bytes, max(bytes) FILTER (WHERE place = 274) AS p95_bytes,
       max(bytes) FILTER (WHERE place = 274) * 8 / 300 / 1e6 AS p95_mbit
FROM ranked GROUP BY day
