SELECT *,
    if(min(sentiment) OVER market < max(sentiment) OVER market, abs(corr(stage_one_score, sentiment) OVER market), NULL)
    AS stage_correlation
FROM (
    SELECT market_id, obs_date,
        sum(list_sum([if(s.std > 0, s.first_loading * (x[s.f] - s.mean) / s.std, 0) FOR s IN sides]))
            AS stage_one_score,
        sum(if(std > 0, loading * (x[f] - mean) / std, 0)) AS sentiment
    FROM $log_features JOIN $log_models USING (market_id)
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY market_id)
