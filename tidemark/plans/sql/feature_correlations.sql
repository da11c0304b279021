WITH cells AS MATERIALIZED $feature_cells
SELECT market_id, a.feature AS feature_a, b.feature AS feature_b,
    if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
FROM cells AS a JOIN cells AS b USING (market_id, obs_date)
WHERE a.f < b.f
GROUP BY ALL
