SELECT * EXCLUDE (pos) FROM $chart_pairs
QUALIFY row_number() OVER (PARTITION BY market_id, run_date, fetched_at, epoch_millis ORDER BY pos) = 1
