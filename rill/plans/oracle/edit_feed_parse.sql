WITH feed AS (
  SELECT seq, ingest_ts, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
  FROM edit_feed_lines
),
typed AS (
  SELECT seq, ingest_ts, obj,
         json_type(obj, '$.ts') AS t_ts, json_type(obj, '$.channel') AS t_channel,
         json_type(obj, '$.title') AS t_title, json_type(obj, '$.user') AS t_user,
         json_type(obj, '$.byte_diff') AS t_bd, json_type(obj, '$.is_bot') AS t_bot,
         json_type(obj, '$.is_minor') AS t_minor,
         TRY_CAST(json_extract(obj, '$.byte_diff') AS HUGEINT) AS bd
  FROM feed
),
checked AS (
  SELECT *,
         obj IS NOT NULL
         AND t_ts IN ('BIGINT', 'UBIGINT')
         AND coalesce(t_channel, 'NULL') IN ('NULL', 'VARCHAR')
         AND coalesce(t_title, 'NULL') IN ('NULL', 'VARCHAR')
         AND coalesce(t_user, 'NULL') IN ('NULL', 'VARCHAR')
         AND coalesce(t_bot, 'NULL') IN ('NULL', 'BOOLEAN')
         AND coalesce(t_minor, 'NULL') IN ('NULL', 'BOOLEAN')
         AND (coalesce(t_bd, 'NULL') = 'NULL'
              OR (t_bd IN ('BIGINT', 'UBIGINT') AND bd BETWEEN -2147483648 AND 2147483647)) AS ok
  FROM typed
)
SELECT seq, ingest_ts,
       CASE WHEN ok THEN make_timestamp(CAST(json_extract(obj, '$.ts') AS BIGINT) * 1000)::TIMESTAMPTZ END AS ts,
       CASE WHEN ok THEN json_extract_string(obj, '$.channel') END AS channel,
       CASE WHEN ok THEN json_extract_string(obj, '$.title') END AS title,
       CASE WHEN ok THEN json_extract_string(obj, '$.user') END AS "user",
       CASE WHEN ok THEN CAST(json_extract(obj, '$.byte_diff') AS INTEGER) END AS byte_diff,
       CASE WHEN ok THEN CAST(json_extract(obj, '$.is_bot') AS BOOLEAN) END AS is_bot,
       CASE WHEN ok THEN CAST(json_extract(obj, '$.is_minor') AS BOOLEAN) END AS is_minor,
       CASE WHEN ok THEN 'ok' ELSE 'reject' END AS parse_status
FROM checked
