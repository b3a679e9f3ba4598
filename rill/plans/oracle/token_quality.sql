WITH {{token_parsed}}
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS lines,
       count(*) FILTER (WHERE parse_status = 'ok') AS ok,
       count(*) FILTER (WHERE parse_status = 'sentinel') AS sentinel,
       count(*) FILTER (WHERE parse_status = 'reject') AS reject
FROM token_events GROUP BY 1
