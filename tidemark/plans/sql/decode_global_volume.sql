SELECT market_id, run_date, fetched_at, (doc ->> '$$.data.total_volume.usd')::DOUBLE AS dollar_volume
FROM $usable_responses
WHERE feed = 'global'
