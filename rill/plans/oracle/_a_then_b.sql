ordered AS (
  SELECT seq, ts, value,
         parse_status = 'ok' AND event_type = 'a' AS is_a,
         parse_status = 'ok' AND event_type = 'b' AS is_b,
         lead(seq) OVER w AS next_seq, lead(ts) OVER w AS next_ts, lead(value) OVER w AS next_value,
         lead(parse_status = 'ok' AND event_type = 'b') OVER w AS next_is_b
  FROM token_events
  WINDOW w AS (ORDER BY ts, seq, line)
),
matches AS (
  SELECT seq AS first_seq, next_seq AS second_seq, next_ts AS ts,
         'a' || CAST(value AS VARCHAR) || 'b' || CAST(next_value AS VARCHAR) AS result
  FROM ordered WHERE is_a AND next_is_b
)
