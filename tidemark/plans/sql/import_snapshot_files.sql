SELECT source_name, market_id, file_name = source_name || '_backfill.csv' AS is_backfill,
    if(is_backfill, written_at::DATE, try_cast(regexp_extract(file_name, '_(.*)\.csv', 1) AS DATE)) AS run_date,
    lines.* EXCLUDE (market_id, source_name, file_name)
FROM $scan_snapshots AS lines
JOIN (SELECT market_id, file_name, max(written_at) AS written_at FROM snapshot_files GROUP BY ALL)
    USING (market_id, file_name)
WHERE run_date IS NOT NULL
