SELECT market_id, run_date,
    dense_rank() OVER (PARTITION BY market_id, run_date, fetched_at ORDER BY obs_date)::INT AS line_no,
    obs_date, search_interest
FROM $shape_search_interest
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY market_id, run_date)
    AND chunk_no = min(chunk_no) OVER (PARTITION BY market_id, run_date, fetched_at, obs_date)
