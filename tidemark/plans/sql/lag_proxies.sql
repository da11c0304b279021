SELECT *,
    lag(price_index, 7, 0) OVER dates AS price_index_lag,
    lag(volatility, 7, 0) OVER dates AS volatility_lag,
    lag(search_interest, 7, 0) OVER dates AS search_interest_lag,
    lag(social_score, 7, 0) OVER dates AS social_score_lag,
    lag(dollar_volume, 7, 0) OVER dates AS dollar_volume_lag,
    lag(active_addresses, 7, 0) OVER dates AS active_addresses_lag,
    lag(onchain_usd, 7, 0) OVER dates AS onchain_usd_lag
FROM $proxy_panel
WINDOW dates AS (PARTITION BY market_id ORDER BY obs_date)
