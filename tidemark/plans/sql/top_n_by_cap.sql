SELECT *, market_cap / nullif(sum(market_cap) OVER (PARTITION BY market_id, run_date), 0) AS cap_weight
FROM (
    SELECT market_id, run_date,
        row_number() OVER (PARTITION BY market_id, run_date ORDER BY market_cap DESC, coin_id)::INT AS cap_rank,
        coin_id, symbol, market_cap, current_price, total_volume
    FROM $day_quotes
    WHERE market_cap IS NOT NULL
)
WHERE cap_rank <= 100
