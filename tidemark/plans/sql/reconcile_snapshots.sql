WITH lines AS $log_lines
SELECT * FROM $winners_of_lines
