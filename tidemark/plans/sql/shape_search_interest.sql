SELECT DISTINCT market_id, run_date, fetched_at, chunk_no, obs_date, cryptocurrency::DOUBLE AS search_interest
FROM search_exports
WHERE NOT is_backfill AND obs_date BETWEEN run_date - 30 AND run_date
