WITH {{token_parsed}}
SELECT seq, ts AS ingest_ts, line AS value FROM token_events WHERE parse_status = 'reject'
