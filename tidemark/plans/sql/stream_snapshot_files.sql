SELECT market_id, source_name, obs_date, * EXCLUDE (market_id, source_name, obs_date)
FROM $scan_snapshots
QUALIFY row_number() OVER (PARTITION BY market_id, source_name, obs_date ORDER BY file_name, line_no) = 1
