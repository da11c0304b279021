-- The scaled and filled panel of the caller's `winners`, for each of the caller's `windows`.
WITH scaled AS (
    SELECT market_id, window_rows, obs_date, proxy,
        if(max(value) OVER series = 0, value, value / max(value) OVER series * 100) AS value
    FROM $raw_panel_of_winners
    UNPIVOT INCLUDE NULLS (value FOR proxy IN (
        price_index, volatility, search_interest, social_score, dollar_volume, active_addresses, onchain_usd
    ))
    WINDOW series AS (PARTITION BY market_id, window_rows, proxy)
), filled AS (
    SELECT * REPLACE (coalesce(if(proxy = 'search_interest', last_value(value IGNORE NULLS) OVER so_far, value), 0)
        AS value)
    FROM scaled
    WINDOW so_far AS (PARTITION BY market_id, window_rows, proxy ORDER BY obs_date)
)
SELECT * FROM filled
PIVOT (first(value) FOR proxy IN (
    'price_index', 'volatility', 'search_interest', 'social_score', 'dollar_volume', 'active_addresses', 'onchain_usd'
))
