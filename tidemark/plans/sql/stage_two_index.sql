WITH cells AS MATERIALIZED (FROM $feature_cells WHERE f <= 7),
matrices AS (
    SELECT market_id AS series, a.f AS i, b.f AS j, avg(a.z * b.z) AS r
    FROM cells AS a JOIN cells AS b USING (market_id, obs_date)
    GROUP BY ALL
), scores AS (
    SELECT market_id, obs_date, sum(v[f] * z) AS sentiment
    FROM cells JOIN $leading_component ON series = market_id
    GROUP BY ALL
)
SELECT *, sentiment - lag(sentiment) OVER (PARTITION BY market_id ORDER BY obs_date) AS sentiment_delta
FROM $proxy_panel JOIN scores USING (market_id, obs_date)
