WITH quotes AS MATERIALIZED $day_quotes,
gains AS (
    SELECT market_id, coin_id, today.run_date AS obs_date, today.current_price / yesterday.current_price - 1 AS gain
    FROM quotes AS today JOIN quotes AS yesterday USING (market_id, coin_id)
    WHERE yesterday.run_date = today.run_date - 1 AND today.current_price > 0 AND yesterday.current_price > 0
)
SELECT market_id, coin_id, count(*) AS pair_count, regr_intercept(gain, sentiment_delta) AS alpha,
    if(min(gain) < max(gain), regr_slope(gain, sentiment_delta), 0) AS beta,
    if(min(gain) < max(gain), corr(gain, sentiment_delta) ** 2, NULL) AS r_squared
FROM gains JOIN $sentiment_index USING (market_id, obs_date)
WHERE sentiment_delta IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 20 AND count(DISTINCT sentiment_delta) > 1
