WITH panel AS $panel_of_winners,
features AS MATERIALIZED $features_of_panel,
samples AS (SELECT market_id AS series, x FROM features)
SELECT *, sentiment - lag(sentiment) OVER (PARTITION BY market_id ORDER BY obs_date) AS sentiment_delta
FROM (
    SELECT features.* EXCLUDE (x, row_no, panel_rows), sum(if(std > 0, loading * (x[f] - mean) / std, 0)) AS sentiment
    FROM features JOIN $two_stage_fit ON series = market_id
    GROUP BY ALL
)
