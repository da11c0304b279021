SELECT market_id, run_date, run_date AS obs_date, active_addresses, onchain_usd
FROM $decode_latest_point JOIN $decode_chain_stats USING (market_id, run_date, fetched_at)
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY market_id, run_date)
