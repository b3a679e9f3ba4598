WITH {{access_parsed}}
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS lines,
       count(*) FILTER (WHERE parse_status = 'ok') AS ok,
       count(*) FILTER (WHERE parse_status = 'sentinel') AS sentinel,
       count(*) FILTER (WHERE parse_status = 'reject') AS reject,
       CAST(coalesce(sum(failure) FILTER (WHERE parse_status = 'ok'), 0) AS BIGINT) AS failures
FROM downloads GROUP BY 1
