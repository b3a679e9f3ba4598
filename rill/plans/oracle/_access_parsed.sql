ws_chars AS (
  -- The characters java.lang.String.trim removes (U+0001 to U+0020).
  SELECT string_agg(chr(i::INTEGER), '' ORDER BY i) AS chars FROM range(1, 33) r(i)
),
access_parts AS (
  SELECT seq, ingest_ts AS ts, value, string_split(rtrim(value, '"'), '"') AS parts
  FROM access_log_lines
),
access_fields AS (
  SELECT seq, ts, value, len(parts) AS n_parts,
         trim(parts[1], (SELECT chars FROM ws_chars)) AS head,
         string_split(rtrim(trim(parts[2], (SELECT chars FROM ws_chars)), ' '), ' ')[2] AS target,
         translate(string_split(rtrim(trim(parts[3], (SELECT chars FROM ws_chars)), ' '), ' ')[1],
                   -- Arabic-Indic, Extended Arabic-Indic, Devanagari, Bengali and fullwidth digits.
                   '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹०१२३४५६७८९০১২৩৪৫৬৭৮৯０１２３４５６７８９',
                   '01234567890123456789012345678901234567890123456789') AS status_word
  FROM access_parts
),
access_checked AS (
  SELECT seq, ts, value, n_parts, target,
         coalesce(regexp_matches(head, '^[^\[]*\[[^\[]'), false) AS has_time,
         target IS NOT NULL AND NOT regexp_full_match(target, '/+') AS has_target,
         CASE WHEN regexp_full_match(status_word, '[+-]?[0-9]+') THEN TRY_CAST(status_word AS INTEGER) END AS status
  FROM access_fields
),
access_parsed AS (
  SELECT seq, ts, value, target, status,
         CASE WHEN value IS NULL THEN 'reject'
              WHEN n_parts < 4 THEN 'sentinel'
              WHEN has_time AND has_target AND status IS NOT NULL THEN 'ok'
              ELSE 'reject' END AS parse_status,
         has_time, has_target
  FROM access_checked
),
downloads AS (
  SELECT seq, ts, value,
         CASE parse_status WHEN 'ok' THEN string_split(rtrim(target, '/'), '/')[-1]
                           WHEN 'sentinel' THEN 'Illegal_MSG' END AS package,
         CASE parse_status WHEN 'ok' THEN CASE WHEN status = 200 THEN 1 ELSE 0 END
                           WHEN 'sentinel' THEN 0 END AS success,
         CASE parse_status WHEN 'ok' THEN CASE WHEN status = 200 THEN 0 ELSE 1 END
                           WHEN 'sentinel' THEN 0 END AS failure,
         parse_status, has_time, has_target, status
  FROM access_parsed
)
