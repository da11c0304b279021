SELECT market_id, coin_id, run_date, current_price,
    CASE
        WHEN count(current_price) OVER recent < 30 THEN NULL
        WHEN min(current_price) OVER recent = max(current_price) OVER recent THEN 0
        ELSE stddev_samp(current_price) OVER recent
    END AS volatility,
    coalesce(lag(current_price, 7) OVER recent, 0) AS price_lag,
    current_price - lag(current_price) OVER recent AS price_delta
FROM $day_quotes
WINDOW recent AS (PARTITION BY market_id, coin_id ORDER BY run_date ROWS 29 PRECEDING)
