WITH {{token_parsed}}, {{a_then_b}}
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS matches FROM matches GROUP BY 1
