{{access_parsed}},
served AS (
  SELECT DISTINCT ON (d.seq) d.seq, d.ts, d.ts::DATE AS day,
         string_split(f.head, ' ')[1] AS client, d.package,
         regexp_replace(lower(string_split(d.package, '?')[1]), '\.apk$', '') AS file, d.status,
         CASE WHEN regexp_full_match(size_word, '[0-9]{1,12}') THEN size_word::BIGINT END AS bytes, d.success, d.failure
  FROM downloads d JOIN (
    SELECT DISTINCT ON (seq) seq, head,
           string_split(rtrim(trim(parts[3], (SELECT chars FROM ws_chars)), ' '), ' ')[2] AS size_word
    FROM access_fields JOIN (SELECT seq, parts FROM access_parts) USING (seq)) f USING (seq)
  WHERE parse_status = 'ok'
)
