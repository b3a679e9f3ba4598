WITH {{served}},
hours AS (
  SELECT file, date_trunc('hour', ts) AS hour_start, count(*)::HUGEINT AS n, sum(failure)::HUGEINT AS f
  FROM served GROUP BY ALL
),
rated AS (SELECT *, sum(n) OVER w::HUGEINT AS total, sum(f) OVER w::HUGEINT AS failed FROM hours WINDOW w AS (PARTITION BY file))
SELECT file, hour_start, n::BIGINT AS requests, f::BIGINT AS failures, n * failed / total AS expected,
       (f - n * failed / total) / sqrt(n * (failed / total) * (1 - failed / total)) AS score
FROM rated
WHERE f >= 3 AND f * total > n * failed
  AND (f * total - n * failed) * (f * total - n * failed) > 9 * n * failed * (total - failed)
