SELECT market_id, run_date, obs_date, price_index, dollar_volume
FROM $chart_pairs
WHERE obs_date BETWEEN run_date - 365 AND run_date
QUALIFY rank() OVER (PARTITION BY market_id ORDER BY run_date DESC, fetched_at DESC) = 1
    AND row_number() OVER (PARTITION BY market_id, run_date, fetched_at, obs_date ORDER BY pos) = 1
