WITH {{token_parsed}}, {{a_then_b}}
SELECT result AS value FROM matches
