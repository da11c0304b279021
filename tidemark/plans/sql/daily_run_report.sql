WITH tries AS MATERIALIZED (
    SELECT market_id, run_date, fetched_at, reason IS NULL AS usable,
        CASE
            WHEN feed IN ('markets', 'global') THEN 'market'
            WHEN feed IN ('addresses', 'chain_stats') THEN 'onchain'
            WHEN feed = 'fear_greed' THEN 'social'
        END AS source_name
    FROM $responses
    WHERE NOT is_backfill
    UNION ALL
    SELECT market_id, run_date, fetched_at, true, 'search' FROM search_exports WHERE NOT is_backfill
), tallies AS (
    SELECT market_id, run_date, source_name, count(DISTINCT fetched_at) AS tried, bool_or(usable) AS usable
    FROM tries
    GROUP BY ALL
), files AS (
    SELECT market_id, run_date, source_name, count(*) AS saved FROM $stream_ingest GROUP BY ALL
)
SELECT market_id, run_date, source_name, coalesce(tried, 0) AS attempts, coalesce(saved, 0) AS rows_saved,
    CASE
        WHEN rows_saved > 0 THEN 'saved'
        WHEN attempts = 0 THEN 'absent'
        WHEN source_name = 'search' OR (source_name = 'social' AND usable) THEN 'empty'
        ELSE 'failed'
    END AS outcome
FROM (SELECT DISTINCT market_id, run_date, unnest(['market', 'onchain', 'search', 'social']) AS source_name FROM tries)
LEFT JOIN tallies USING (market_id, run_date, source_name)
LEFT JOIN files USING (market_id, run_date, source_name)
