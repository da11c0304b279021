SELECT DISTINCT * FROM $log_lines
