WITH {{token_parsed}}
SELECT seq, ts, event_type, value, parse_status FROM token_events
