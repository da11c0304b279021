WITH rolled AS (
    SELECT market_id, run_date, price_index AS raw_price,
        if(min(price_index) OVER recent = max(price_index) OVER recent, 0, stddev_samp(price_index) OVER recent)
            AS raw_volatility
    FROM $cap_weighted_index
    WINDOW recent AS (PARTITION BY market_id ORDER BY run_date ROWS 29 PRECEDING)
    QUALIFY count(price_index) OVER recent = 30
)
SELECT *, coalesce(100 * raw_price / nullif(max(raw_price) OVER market, 0), raw_price) AS price_index,
    coalesce(100 * raw_volatility / nullif(max(raw_volatility) OVER market, 0), raw_volatility) AS volatility
FROM rolled
WINDOW market AS (PARTITION BY market_id)
