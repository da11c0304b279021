WITH targets AS MATERIALIZED (
    SELECT *,
        if(price_index > 0 AND lead(price_index) OVER dates > 0, lead(price_index) OVER dates / price_index - 1, NULL)
            AS target
    FROM $held_out_scores
    WINDOW dates AS (PARTITION BY market_id ORDER BY obs_date)
), fitted AS (
    SELECT market_id, regr_slope(target, sentiment) AS slope, regr_intercept(target, sentiment) AS intercept,
        avg(target) AS baseline_return
    FROM targets
    WHERE rows_after_training < 0 AND target IS NOT NULL
    GROUP BY market_id
    HAVING count(DISTINCT sentiment) > 1
)
SELECT market_id, obs_date, sentiment, intercept + slope * sentiment AS predicted_return, baseline_return,
    target AS actual_return
FROM targets JOIN fitted USING (market_id)
WHERE rows_after_training > 0
