WITH firsts AS (SELECT DISTINCT * EXCLUDE (body_text) FROM feed_payloads WHERE page_no = 1),
partners(source_name, feed, missing_feed) AS (
    VALUES ('market', 'markets', 'global'), ('market', 'global', 'markets'),
        ('onchain', 'addresses', 'chain_stats'), ('onchain', 'chain_stats', 'addresses')
)
SELECT market_id, run_date, fetched_at, source_name, missing_feed, other.http_status AS missing_status
FROM firsts AS landed
JOIN partners USING (feed)
LEFT JOIN (SELECT * RENAME (feed AS missing_feed) FROM firsts) AS other
    USING (market_id, run_date, fetched_at, missing_feed)
WHERE landed.http_status = 200 AND other.http_status IS DISTINCT FROM 200
