SELECT market_id, run_date, obs_date, chunk_no, cryptocurrency::DOUBLE AS search_interest
FROM search_exports
WHERE is_backfill AND obs_date BETWEEN run_date - 730 AND run_date
QUALIFY rank() OVER (PARTITION BY market_id ORDER BY run_date DESC, fetched_at DESC) = 1
    AND row_number() OVER (PARTITION BY market_id, run_date, fetched_at, obs_date ORDER BY chunk_no) = 1
