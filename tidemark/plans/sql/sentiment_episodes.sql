WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY obs_date)
        - row_number() OVER (PARTITION BY market_id, regime ORDER BY obs_date) AS island
    FROM (SELECT *, if(sentiment > 1e-9, 'high', 'low') AS regime FROM $sentiment_index)
)
SELECT market_id, row_number() OVER (PARTITION BY market_id ORDER BY min(obs_date))::INT AS episode_no, regime,
    min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS row_count,
    if(regime = 'high', max(sentiment), min(sentiment)) AS extreme_sentiment, avg(sentiment) AS mean_sentiment
FROM islands
GROUP BY market_id, regime, island
