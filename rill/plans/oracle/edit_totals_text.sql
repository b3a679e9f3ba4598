WITH {{edit_totals_3s}}
SELECT '(' || "user" || ',' || CAST(byte_diff AS VARCHAR) || ')' AS value FROM totals
