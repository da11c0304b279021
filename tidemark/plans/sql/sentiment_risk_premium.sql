WITH quotes AS MATERIALIZED $day_quotes,
indexed AS MATERIALIZED $sentiment_index,
gains AS MATERIALIZED (
    SELECT market_id, coin_id, today.run_date AS obs_date, today.current_price / yesterday.current_price - 1 AS gain
    FROM quotes AS today JOIN quotes AS yesterday USING (market_id, coin_id)
    WHERE yesterday.run_date = today.run_date - 1 AND today.current_price > 0 AND yesterday.current_price > 0
), exposures AS (
    SELECT market_id, coin_id, obs_date + age::INT AS obs_date,
        if(min(gain) < max(gain), regr_slope(gain, sentiment_delta), 0) AS exposure
    FROM gains JOIN indexed USING (market_id, obs_date), range(30) AS ages(age)
    WHERE sentiment_delta IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 20 AND min(sentiment_delta) < max(sentiment_delta)
), premiums AS (
    SELECT market_id, obs_date, count(*) AS coin_count,
        if(min(gain) < max(gain), regr_slope(gain, exposure), 0) AS premium
    FROM exposures
    JOIN indexed USING (market_id, obs_date)
    JOIN (SELECT * REPLACE (obs_date - 1 AS obs_date) FROM gains) USING (market_id, coin_id, obs_date)
    GROUP BY ALL
    HAVING count(*) >= 5 AND max(exposure) - min(exposure) > 1e-9
)
SELECT *, avg(premium) OVER market AS mean_premium,
    CASE WHEN min(premium) OVER market < max(premium) OVER market
        THEN avg(premium) OVER market * sqrt(count(*) OVER market) / stddev_samp(premium) OVER market
    END AS t_statistic
FROM premiums
WINDOW market AS (PARTITION BY market_id)
