SELECT market_id, run_date, fetched_at, (doc ->> '$$.values[#-1].y')::DOUBLE AS active_addresses
FROM $usable_responses
WHERE feed = 'addresses'
