SELECT source_name, market_id, run_date, coalesce(line_no, 1) AS line_no, obs_date, price_index, dollar_volume,
    total_market_cap, active_addresses, onchain_usd, search_interest, social_score
FROM (
    SELECT 'market' AS source_name, * FROM $market_snapshot
    UNION ALL BY NAME SELECT 'onchain' AS source_name, * FROM $onchain_snapshot
    UNION ALL BY NAME SELECT 'search' AS source_name, * FROM $search_snapshot
    UNION ALL BY NAME SELECT 'social' AS source_name, * FROM $social_snapshot
)
