SELECT market_id, run_date, obs_date, social_score
FROM $extract_html_series
QUALIFY rank() OVER (PARTITION BY market_id ORDER BY run_date DESC, fetched_at DESC) = 1
    AND row_number() OVER (PARTITION BY market_id, run_date, fetched_at, obs_date ORDER BY entry_no) = 1
