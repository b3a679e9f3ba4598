WITH {{edit_totals_day}}
SELECT * FROM totals
