WITH fresh AS MATERIALIZED (SELECT *, false AS is_backfill FROM $stream_ingest)
SELECT DISTINCT * FROM $log_lines ANTI JOIN fresh USING (source_name, market_id, is_backfill, run_date)
UNION ALL BY NAME
SELECT * FROM fresh
