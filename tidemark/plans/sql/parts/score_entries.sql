-- Every entry of the usable fear-and-greed responses; `recency` is 1 for the newest of a response.
SELECT is_backfill, market_id, run_date, fetched_at, entry_no::INT AS entry_no,
    make_timestamp((entry ->> 'timestamp')::BIGINT * 1000000)::DATE AS obs_date,
    (entry ->> 'value')::DOUBLE AS social_score,
    row_number() OVER (
        PARTITION BY is_backfill, market_id, run_date, fetched_at
        ORDER BY (entry ->> 'timestamp')::BIGINT DESC, entry_no
    ) AS recency
FROM (
    SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM (SELECT * EXCLUDE (doc), json_extract(doc, '$$.data[*]') AS entries FROM $usable_responses
        WHERE feed = 'fear_greed')
)
