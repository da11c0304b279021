-- The caller's `winners` side by side on the market dates.
SELECT market_id, obs_date, market.price_index, search.search_interest, social.social_score,
    market.dollar_volume, onchain.active_addresses, onchain.onchain_usd
FROM (FROM winners WHERE source_name = 'market') AS market
LEFT JOIN (FROM winners WHERE source_name = 'onchain') AS onchain USING (market_id, obs_date)
LEFT JOIN (FROM winners WHERE source_name = 'search') AS search USING (market_id, obs_date)
LEFT JOIN (FROM winners WHERE source_name = 'social') AS social USING (market_id, obs_date)
