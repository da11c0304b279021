-- All panel rows, scored by a model that has not seen the last 30.
WITH features AS MATERIALIZED (SELECT * FROM $log_features WHERE panel_rows >= 60),
samples AS (SELECT market_id AS series, x FROM features WHERE row_no <= panel_rows - 30)
SELECT market_id, obs_date, price_index, row_no - (panel_rows - 30) AS rows_after_training,
    sum(if(std > 0, loading * (x[f] - mean) / std, 0) ORDER BY p) AS sentiment
FROM features JOIN $two_stage_fit ON series = market_id
GROUP BY ALL
