WITH quotes AS MATERIALIZED $day_quotes,
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY market_id, run_date ORDER BY market_cap, coin_id) - 1 AS i,
        count(*) OVER (PARTITION BY market_id, run_date) AS n
    FROM quotes
    WHERE market_cap > 0
), gains AS (
    SELECT today.*, today.run_date AS obs_date, tomorrow.current_price / today.current_price - 1 AS gain
    FROM numbered AS today JOIN quotes AS tomorrow USING (market_id, coin_id)
    WHERE tomorrow.run_date = today.run_date + 1 AND today.current_price > 0 AND tomorrow.current_price > 0 AND n >= 5
)
SELECT if(sentiment > 1e-9, 'high', 'low') AS regime, (1 + 5 * i // n)::INT AS size_quintile, count(*) AS return_count,
    avg(gain) AS mean_return, sum(gain * market_cap) / sum(market_cap) AS weighted_return
FROM gains JOIN $sentiment_index USING (market_id, obs_date)
GROUP BY ALL
