SELECT market_id, run_date, row_number() OVER (PARTITION BY market_id, run_date ORDER BY entry_no)::INT AS line_no,
    obs_date, social_score
FROM (
    SELECT * FROM $extract_html_series
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY market_id, run_date)
        AND row_number() OVER (PARTITION BY market_id, run_date, fetched_at ORDER BY entry_no DESC) <= 30
)
