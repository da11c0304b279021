SELECT * FROM (SELECT market_id, obs_date, feature, z FROM $feature_cells)
PIVOT (first(z) AS z FOR feature IN (
    'price_index', 'volatility', 'search_interest', 'social_score', 'dollar_volume', 'active_addresses', 'onchain_usd',
    'price_index_lag', 'volatility_lag', 'search_interest_lag', 'social_score_lag', 'dollar_volume_lag',
    'active_addresses_lag', 'onchain_usd_lag'
))
