WITH {{served}},
runs AS (
  SELECT *, coalesce(sum(success) OVER (PARTITION BY client, file ORDER BY ts, seq
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM served
),
episodes AS (
  SELECT file, sum(failure) AS failures, min(epoch_ms(ts)) FILTER (WHERE failure = 1) AS failed,
         max(epoch_ms(ts)) FILTER (WHERE success = 1) AS served
  FROM runs GROUP BY client, file, run HAVING sum(failure) > 0
)
SELECT file, count(*) AS episodes, count(served) AS recovered, sum(failures)::BIGINT AS failures,
       avg(served - failed) AS mean_wait_ms
FROM episodes GROUP BY file
