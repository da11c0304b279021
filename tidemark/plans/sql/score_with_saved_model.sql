SELECT market_id, obs_date, max(obs_date) FILTER (rows_after_training = 0) OVER dates AS trained_through,
    sentiment, sentiment - lag(sentiment) OVER dates AS sentiment_delta
FROM $held_out_scores
WINDOW dates AS (PARTITION BY market_id ORDER BY obs_date)
QUALIFY rows_after_training > 0
