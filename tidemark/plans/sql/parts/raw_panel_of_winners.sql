-- The unscaled panel rows of the caller's `winners`, for each `window_rows` of the caller's `windows`.
SELECT *,
    if(min(price_index) OVER recent = max(price_index) OVER recent, 0, stddev_samp(price_index) OVER recent)
        AS volatility
FROM $joined_winners, windows
WHERE market_id IN (SELECT market_id FROM winners GROUP BY market_id HAVING count(DISTINCT source_name) = 4)
WINDOW recent AS (PARTITION BY market_id, window_rows ORDER BY obs_date ROWS window_rows - 1 PRECEDING)
QUALIFY count(price_index) OVER recent = window_rows
