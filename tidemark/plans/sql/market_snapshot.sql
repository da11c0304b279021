WITH coins AS MATERIALIZED $decode_markets,
unbroken AS (
    SELECT market_id, run_date, fetched_at FROM $responses
    WHERE feed = 'markets' AND NOT is_backfill
    GROUP BY ALL
    HAVING count(reason) = 0 AND list(page_no ORDER BY page_no) = range(1, count(*) + 1)
), latest AS (
    SELECT * FROM $decode_global_volume
    SEMI JOIN unbroken USING (market_id, run_date, fetched_at)
    SEMI JOIN coins USING (market_id, run_date, fetched_at)
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY market_id, run_date)
), kept AS (
    SELECT * FROM coins
    WHERE market_cap IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market_id, run_date, fetched_at ORDER BY page_no, entry_no) <= 100
)
SELECT market_id, run_date, run_date AS obs_date,
    coalesce(sum(current_price * market_cap), 0) / nullif(sum(market_cap), 0) AS price_index,
    dollar_volume, coalesce(sum(market_cap), 0) AS total_market_cap
FROM latest LEFT JOIN kept USING (market_id, run_date, fetched_at)
GROUP BY ALL
