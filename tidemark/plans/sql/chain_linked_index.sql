WITH lists AS MATERIALIZED $top_n_by_cap,
steps AS (
    SELECT *, lag(run_date) OVER (PARTITION BY market_id ORDER BY run_date) AS previous_date
    FROM (SELECT DISTINCT market_id, run_date FROM lists)
), links AS (
    SELECT steps.market_id, steps.run_date, count(*) AS linked_coins,
        sum(held.market_cap * today.current_price / held.current_price) / sum(held.market_cap) AS ratio
    FROM steps
    JOIN lists AS held ON held.market_id = steps.market_id AND held.run_date = previous_date
    JOIN $day_quotes AS today
        ON today.market_id = steps.market_id AND today.run_date = steps.run_date AND today.coin_id = held.coin_id
    WHERE held.market_cap > 0 AND held.current_price > 0 AND today.current_price > 0
    GROUP BY ALL
)
SELECT market_id, run_date, coalesce(linked_coins, 0) AS linked_coins, coalesce(ratio, 1) AS growth,
    100 * product(coalesce(ratio, 1)) OVER (PARTITION BY market_id ORDER BY run_date) AS index_level
FROM steps LEFT JOIN links USING (market_id, run_date)
