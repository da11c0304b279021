-- The caller's `panel` with the list `x` of its seven proxies and their lags.
SELECT * EXCLUDE (now), row_number() OVER dates AS row_no, count(*) OVER (PARTITION BY market_id) AS panel_rows,
    now || coalesce(lag(now, 7) OVER dates, [0, 0, 0, 0, 0, 0, 0]) AS x
FROM (
    SELECT *,
        [price_index, volatility, search_interest, social_score, dollar_volume, active_addresses, onchain_usd] AS now
    FROM panel
)
WINDOW dates AS (PARTITION BY market_id ORDER BY obs_date)
QUALIFY panel_rows >= 8
