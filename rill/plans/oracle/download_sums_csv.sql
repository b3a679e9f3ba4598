WITH {{access_parsed}},
counted AS (
  SELECT package, (epoch_us(ts) // 1000 // 10000) AS w, success, failure
  FROM downloads WHERE parse_status <> 'reject' AND ts IS NOT NULL
)
SELECT CAST(sum(success) AS BIGINT) || '|' || CAST(sum(failure) AS BIGINT) AS value
FROM counted GROUP BY package, w
