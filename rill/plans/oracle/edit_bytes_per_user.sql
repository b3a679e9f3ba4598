WITH {{edit_totals_3s}}
SELECT * FROM totals
