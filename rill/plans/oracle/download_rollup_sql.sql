WITH {{access_parsed}}, {{rollup}}
SELECT * FROM rollup
