SELECT market_id, run_date, fetched_at, coalesce((doc ->> 'estimated_transaction_volume_usd')::DOUBLE, 0) AS onchain_usd
FROM $usable_responses
WHERE feed = 'chain_stats'
