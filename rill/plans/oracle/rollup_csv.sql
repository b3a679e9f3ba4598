WITH {{access_parsed}}, {{rollup}}
SELECT mean_time_ms || '|'
       || CASE WHEN regexp_matches(package, '[|"\r\n]') THEN '"' || replace(package, '"', '\"') || '"' ELSE package END
       || '|' || success || '|' || failure AS value
FROM rollup
