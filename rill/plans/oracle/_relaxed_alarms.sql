failing AS (
  SELECT * FROM pairwise WHERE success < failure
),
paired AS (
  SELECT package, time_ms, window_start AS first_window_start, success AS s1, failure AS f1,
         lead(window_start) OVER w AS second_window_start,
         lead(success) OVER w AS s2, lead(failure) OVER w AS f2
  FROM failing
  WINDOW w AS (PARTITION BY package ORDER BY window_start)
),
alarms AS (
  SELECT package, time_ms, first_window_start, second_window_start,
         CASE WHEN s1 + s2 + f1 + f2 = 0 THEN 0.0 ELSE (f1 + f2) / (s1 + s2 + f1 + f2) END AS failure_rate,
         CAST(CASE WHEN s1 + s2 + f1 + f2 = 0 THEN 0 ELSE (f1 + f2) // (s1 + s2 + f1 + f2) END AS INTEGER) AS failure_rate_int
  FROM paired WHERE second_window_start IS NOT NULL
)
