WITH {{access_parsed}},
reached AS (
  SELECT DISTINCT seq, max(ingest_ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       - INTERVAL 3500 MILLISECOND AS watermark
  FROM access_log_lines
),
placed AS (
  SELECT package, time_bucket(INTERVAL 10 SECOND, ts) AS window_start, success, failure,
         coalesce(time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND <= watermark, false) AS late
  FROM downloads JOIN reached USING (seq) WHERE parse_status <> 'reject'
)
SELECT package, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) FILTER (WHERE late) AS late_lines,
       sum(success) FILTER (WHERE NOT late)::BIGINT AS published_success,
       sum(failure) FILTER (WHERE NOT late)::BIGINT AS published_failure,
       sum(success)::BIGINT AS success, sum(failure)::BIGINT AS failure
FROM placed GROUP BY package, window_start HAVING bool_or(late)
