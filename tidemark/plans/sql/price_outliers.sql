SELECT *, (current_price - trailing_mean) / nullif(trailing_std, 0) AS z_score
FROM (
    SELECT market_id, coin_id, run_date, current_price,
        if(list_unique(earlier) = 1, earlier[1], list_avg(earlier)) AS trailing_mean,
        if(list_unique(earlier) = 1, 0, list_stddev_samp(earlier)) AS trailing_std
    FROM (
        SELECT *, list(current_price) OVER (
            PARTITION BY market_id, coin_id ORDER BY run_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
        ) AS earlier
        FROM $day_quotes
        WHERE current_price IS NOT NULL
    )
    WHERE len(earlier) = 30
)
WHERE abs(current_price - trailing_mean) > 5 * trailing_std
