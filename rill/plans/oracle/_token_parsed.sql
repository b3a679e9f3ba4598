token_words AS (
  SELECT seq, ingest_ts AS ts, value AS line, string_split(rtrim(value, ' '), ' ') AS words
  FROM token_lines
),
token_number AS (
  SELECT *, translate(words[2],
                      -- Arabic-Indic, Extended Arabic-Indic, Devanagari, Bengali and fullwidth digits.
                      '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹०१२३४५६७८९০১২৩৪৫৬৭৮৯０１２３４５６７８９',
                      '01234567890123456789012345678901234567890123456789') AS num_text
  FROM token_words
),
token_checked AS (
  SELECT seq, ts, line, words,
         CASE WHEN regexp_full_match(num_text, '[+-]?[0-9]+') THEN TRY_CAST(num_text AS INTEGER) END AS num
  FROM token_number
),
tokens AS (
  SELECT seq, ts, line,
         CASE WHEN line IS NULL THEN 'reject' WHEN len(words) <> 2 THEN 'sentinel'
              WHEN num IS NOT NULL THEN 'ok' ELSE 'reject' END AS parse_status,
         words, num
  FROM token_checked
),
token_events AS (
  SELECT seq, ts, line,
         CASE parse_status WHEN 'ok' THEN words[1] WHEN 'sentinel' THEN 'error' END AS event_type,
         CASE parse_status WHEN 'ok' THEN num WHEN 'sentinel' THEN 0 END AS value,
         parse_status
  FROM tokens
)
