WITH coins AS (
    SELECT * FROM $day_quotes
    WHERE market_cap IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coin_id, run_date ORDER BY total_volume DESC NULLS LAST, market_id) = 1
), kept AS (
    SELECT *, count(*) OVER (PARTITION BY run_date) AS coins_quoted
    FROM coins
    QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY market_cap DESC, coin_id) <= 100
)
SELECT run_date, coins_quoted, sum(market_cap) AS total_market_cap,
    coalesce(sum(current_price * market_cap), 0) / nullif(sum(market_cap), 0) AS price_index
FROM kept
GROUP BY ALL
