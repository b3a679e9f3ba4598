WITH {{access_parsed}},
counted AS (
  SELECT package, epoch_us(ts) // 1000 AS ms, success, failure
  FROM downloads WHERE parse_status <> 'reject' AND ts IS NOT NULL
),
windows AS (
  SELECT package, (ms // 10000) * 10000 AS ws,
         CAST(sum(success) AS BIGINT) AS success, CAST(sum(failure) AS BIGINT) AS failure
  FROM counted GROUP BY package, ws
),
flagged AS (
  SELECT *, success < failure AS fails,
         (success < failure) AND NOT coalesce(lag(success < failure) OVER (PARTITION BY package ORDER BY ws), false)
           AS starts
  FROM windows
),
runs AS (
  SELECT *, sum(CAST(starts AS BIGINT)) OVER (PARTITION BY package ORDER BY ws
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged
)
SELECT package,
       to_timestamp(0) + to_milliseconds(min(ws)) AS outage_start,
       to_timestamp(0) + to_milliseconds(max(ws) + 10000) AS outage_end,
       count(*) AS windows, CAST(sum(success) AS BIGINT) AS successes, CAST(sum(failure) AS BIGINT) AS failures
FROM runs WHERE fails GROUP BY package, run
