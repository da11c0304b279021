WITH cells AS (
    SELECT * FROM $sentiment_index
    UNPIVOT (value FOR proxy IN (
        price_index, volatility, search_interest, social_score, dollar_volume, active_addresses, onchain_usd
    ))
), lagged AS (
    SELECT market_id, proxy, lag_rows::INT AS lag_rows, sentiment,
        lag(value, lag_rows) OVER (PARTITION BY market_id, proxy, lag_rows ORDER BY obs_date) AS earlier
    FROM cells, range(15) AS lags(lag_rows)
)
SELECT market_id, proxy, lag_rows, count(earlier) AS pair_count,
    if(
        count(earlier) >= 3 AND count(DISTINCT earlier) > 1
            AND count(DISTINCT sentiment) FILTER (earlier IS NOT NULL) > 1,
        corr(sentiment, earlier),
        NULL
    ) AS correlation
FROM lagged
GROUP BY ALL
