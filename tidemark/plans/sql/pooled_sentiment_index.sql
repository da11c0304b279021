WITH samples AS MATERIALIZED (
    SELECT 0 AS series, market_id, obs_date, list(z ORDER BY f) AS x FROM $feature_cells GROUP BY market_id, obs_date
)
SELECT *, sentiment - lag(sentiment) OVER (PARTITION BY market_id ORDER BY obs_date) AS sentiment_delta
FROM (
    SELECT market_id, obs_date, sum(if(std > 0, loading * (x[f] - mean) / std, 0)) AS sentiment
    FROM samples JOIN $two_stage_fit USING (series)
    GROUP BY ALL
)
