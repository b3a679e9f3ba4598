timed AS (
  SELECT d.*,
         CASE WHEN d.parse_status = 'ok'
              THEN coalesce(try_strptime(regexp_extract(d.value, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z'), d.ts)
              ELSE d.ts END AS event_ts
  FROM downloads d
),
counted AS (
  SELECT package, seq, epoch_us(event_ts) // 1000 AS ms, success, failure
  FROM timed WHERE parse_status <> 'reject' AND event_ts IS NOT NULL
)
