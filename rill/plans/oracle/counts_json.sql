WITH {{access_parsed}},
counted AS (
  SELECT package, seq, epoch_us(ts) // 1000 AS ms, success, failure
  FROM downloads WHERE parse_status <> 'reject' AND ts IS NOT NULL
)
SELECT CAST(json_object('time', arg_min(ms, (seq, ms)), 'package', package,
                        'success', CAST(sum(success) AS BIGINT), 'failure', CAST(sum(failure) AS BIGINT)) AS VARCHAR) AS value
FROM counted GROUP BY package, ms // 10000
