-- The four logs as one table, copies included, with NaN and infinity as NULL.
SELECT source_name, market_id, is_backfill, run_date, line_no, obs_date,
    if(isfinite(price_index), price_index, NULL) AS price_index,
    if(isfinite(dollar_volume), dollar_volume, NULL) AS dollar_volume,
    if(isfinite(total_market_cap), total_market_cap, NULL) AS total_market_cap,
    if(isfinite(active_addresses), active_addresses, NULL) AS active_addresses,
    if(isfinite(onchain_usd), onchain_usd, NULL) AS onchain_usd,
    if(isfinite(search_interest), search_interest, NULL) AS search_interest,
    if(isfinite(social_score), social_score, NULL) AS social_score
FROM (
    SELECT 'market' AS source_name, * FROM market_log
    UNION ALL BY NAME SELECT 'onchain' AS source_name, * FROM onchain_log
    UNION ALL BY NAME SELECT 'search' AS source_name, * FROM search_log
    UNION ALL BY NAME SELECT 'social' AS source_name, * FROM social_log
)
