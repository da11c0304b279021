WITH old_index AS (
    WITH all_lines AS $log_lines,
    lines AS (FROM all_lines WHERE run_date < (SELECT max(run_date) FROM all_lines)),
    winners AS MATERIALIZED $winners_of_lines
    SELECT market_id, obs_date, sentiment AS old_sentiment FROM $index_of_winners
)
SELECT market_id, obs_date, old_sentiment, sentiment AS new_sentiment,
    if(abs(sentiment - old_sentiment) < 1e-9, 0, sentiment - old_sentiment) AS revision
FROM old_index FULL JOIN $sentiment_index USING (market_id, obs_date)
