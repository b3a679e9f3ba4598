WITH single AS (SELECT DISTINCT ON (edit_id) * FROM edits WHERE "user" IS NOT NULL),
opened AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY "user" ORDER BY ts) <= INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS opens
  FROM single
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY "user" ORDER BY ts) AS session FROM opened)
SELECT "user", min(ts) AS session_start, max(ts) AS session_end, count(*) AS edits,
       count(DISTINCT {'c': channel, 't': title}) AS pages, coalesce(sum(byte_diff), 0)::BIGINT AS byte_diff
FROM numbered GROUP BY "user", session
