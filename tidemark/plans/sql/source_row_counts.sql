SELECT source_name, market_id, count(*) AS stored_rows,
    count(DISTINCT (is_backfill, run_date, line_no)) AS distinct_rows,
    count(DISTINCT (is_backfill, run_date)) AS file_count, count(DISTINCT obs_date) AS date_count,
    count(DISTINCT obs_date) - count(DISTINCT obs_date) FILTER (NOT is_backfill) AS backfill_only_dates,
    min(obs_date) AS first_date, max(obs_date) AS last_date, max(run_date) FILTER (NOT is_backfill) AS last_daily_run
FROM $log_lines
GROUP BY ALL
