SELECT * EXCLUDE (sentiment), sentiment
FROM (
    SELECT market_id, obs_date, proxy, loading * z AS part,
        sum(loading * z) OVER (PARTITION BY market_id, obs_date) AS sentiment
    FROM $feature_cells JOIN $log_models USING (market_id, f)
)
PIVOT (first(part) AS part FOR proxy IN (
    'price_index', 'volatility', 'search_interest', 'social_score', 'dollar_volume', 'active_addresses', 'onchain_usd'
))
