SELECT market_id, run_date,
    row_number() OVER (PARTITION BY market_id, run_date, fetched_at ORDER BY entry_no)::INT AS line_no,
    obs_date, social_score
FROM $score_entries
WHERE NOT is_backfill AND recency <= 7
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY market_id, run_date)
