-- Per package and tumbling window of parsed download rows: the floor of the
-- mean row time (exact: the window start plus the integer mean offset inside
-- the window) and both outcome sums.  Rejects are left out by the HAVING
-- count and conditional sums, so no predicate on the parse status is pushed
-- into the scan.
SELECT
  package,
  window.start AS window_start,
  window.end AS window_end,
  unix_millis(window.start)
    + sum(IF(counted, unix_millis(ts) - unix_millis(window.start), NULL)) div count_if(counted) AS mean_time_ms,
  CAST(sum(IF(counted, success, NULL)) AS BIGINT) AS success,
  CAST(sum(IF(counted, failure, NULL)) AS BIGINT) AS failure
FROM (
  SELECT package, ts, success, failure, parse_status <> 'reject' AND ts IS NOT NULL AS counted
  FROM {downloads}
)
GROUP BY package, window(ts, {size})
HAVING count_if(counted) > 0
