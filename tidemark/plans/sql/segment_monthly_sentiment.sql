WITH monthly AS (
    SELECT market_id, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS index_rows,
        if(abs(avg(sentiment)) < 1e-9, 0, avg(sentiment)) AS value
    FROM $sentiment_index
    GROUP BY ALL
)
SELECT coalesce(segment_name, 'unknown') AS segment_name, month_start, count(*) AS market_count,
    sum(index_rows)::BIGINT AS index_rows, avg(value) AS mean_sentiment, min(value) AS min_sentiment,
    max(value) AS max_sentiment
FROM monthly LEFT JOIN markets USING (market_id)
GROUP BY ALL
