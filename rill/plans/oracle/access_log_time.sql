WITH {{access_parsed}}
SELECT seq, ts, try_strptime(regexp_extract(value, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS log_ts
FROM downloads WHERE parse_status = 'ok'
