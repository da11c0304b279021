WITH loaded AS MATERIALIZED $loaded_histories
SELECT source_name, market_id, run_date, line_no, obs_date, reloaded, price_index, dollar_volume, total_market_cap,
    active_addresses, onchain_usd, search_interest, social_score
FROM (
    SELECT DISTINCT *, false AS reloaded FROM $log_lines ANTI JOIN loaded USING (source_name, market_id)
    WHERE is_backfill
    UNION ALL BY NAME
    SELECT *, true AS reloaded FROM loaded
)
