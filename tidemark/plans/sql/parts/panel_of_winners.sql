WITH windows AS (SELECT 30 AS window_rows)
SELECT * EXCLUDE (window_rows) FROM $panels_of_winners
