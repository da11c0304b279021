SELECT unnest(range(1, 15)) AS f, unnest(proxies || [proxy || '_lag' FOR proxy IN proxies]) AS feature
FROM (
    SELECT [
        'price_index', 'volatility', 'search_interest', 'social_score',
        'dollar_volume', 'active_addresses', 'onchain_usd'
    ] AS proxies
)
