-- The first of the caller's `lines` per source, market and date.
SELECT * FROM lines
QUALIFY row_number() OVER (PARTITION BY source_name, market_id, obs_date ORDER BY is_backfill, run_date, line_no) = 1
