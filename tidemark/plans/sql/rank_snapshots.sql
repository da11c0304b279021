WITH held AS (
    SELECT source_name, market_id, is_backfill, run_date, count(DISTINCT obs_date) AS dates_held FROM $log_lines
    GROUP BY ALL
), won AS (
    SELECT source_name, market_id, is_backfill, run_date, count(*) AS n FROM $reconcile_snapshots GROUP BY ALL
)
SELECT held.*, coalesce(n, 0) AS dates_won,
    row_number() OVER (PARTITION BY source_name, market_id ORDER BY is_backfill, run_date)::INT AS file_rank
FROM held LEFT JOIN won USING (source_name, market_id, is_backfill, run_date)
