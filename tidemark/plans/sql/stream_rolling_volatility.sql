SELECT market_id, obs_date, price_index,
    CASE
        WHEN count(price_index) OVER recent < 30 THEN NULL
        WHEN min(price_index) OVER recent = max(price_index) OVER recent THEN 0
        ELSE stddev_samp(price_index) OVER recent
    END AS volatility
FROM $reconcile_snapshots
WHERE source_name = 'market'
WINDOW recent AS (PARTITION BY market_id ORDER BY obs_date ROWS 29 PRECEDING)
