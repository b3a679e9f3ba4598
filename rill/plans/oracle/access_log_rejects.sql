WITH {{access_parsed}}
SELECT seq, ts AS ingest_ts, value,
       CASE WHEN value IS NULL THEN 'null_line'
            WHEN NOT has_time THEN 'no_bracket_time'
            WHEN NOT has_target THEN 'no_target'
            ELSE 'bad_status' END AS reason
FROM downloads WHERE parse_status = 'reject'
