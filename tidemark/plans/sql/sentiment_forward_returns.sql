WITH published AS MATERIALIZED $sentiment_index,
kept AS (
    SELECT today.market_id, today.obs_date, today.sentiment, later.price_index / today.price_index - 1 AS gain
    FROM published AS today
    JOIN published AS later ON later.market_id = today.market_id AND later.obs_date = today.obs_date + 7
    WHERE today.price_index > 0 AND later.price_index > 0
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY round(sentiment, 6), obs_date) - 1 AS i,
        count(*) OVER (PARTITION BY market_id) AS n
    FROM kept
)
SELECT market_id, (1 + 5 * i // n)::INT AS quintile, count(*) AS row_count, avg(sentiment) AS mean_sentiment,
    avg(gain) AS mean_return, avg((gain > 0)::INT) AS gain_share
FROM numbered
GROUP BY ALL
