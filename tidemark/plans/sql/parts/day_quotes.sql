SELECT * REPLACE (
    if(isfinite(market_cap), market_cap, NULL) AS market_cap,
    if(isfinite(current_price), current_price, NULL) AS current_price,
    if(isfinite(total_volume), total_volume, NULL) AS total_volume
)
FROM coin_quotes
QUALIFY row_number() OVER (PARTITION BY market_id, coin_id, run_date ORDER BY quoted_at DESC) = 1
