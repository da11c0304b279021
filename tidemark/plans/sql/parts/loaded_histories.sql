-- The four histories as backfill lines, each only for the markets that the one before it loaded.
WITH market AS MATERIALIZED $market_history,
onchain AS MATERIALIZED (SELECT * FROM $onchain_history SEMI JOIN market USING (market_id)),
social AS MATERIALIZED (SELECT * FROM $social_history SEMI JOIN onchain USING (market_id)),
searches AS (SELECT * EXCLUDE (chunk_no) FROM $search_history SEMI JOIN social USING (market_id))
SELECT *, true AS is_backfill, row_number() OVER (PARTITION BY source_name, market_id ORDER BY obs_date)::INT AS line_no
FROM (
    SELECT 'market' AS source_name, * FROM market
    UNION ALL BY NAME SELECT 'onchain' AS source_name, * FROM onchain
    UNION ALL BY NAME SELECT 'social' AS source_name, * FROM social
    UNION ALL BY NAME SELECT 'search' AS source_name, * FROM searches
)
