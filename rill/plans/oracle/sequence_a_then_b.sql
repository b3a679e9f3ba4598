WITH {{token_parsed}}, {{a_then_b}}
SELECT * FROM matches
