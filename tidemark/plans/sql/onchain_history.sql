WITH points AS MATERIALIZED (SELECT * FROM $decode_xy_chart WHERE obs_date BETWEEN run_date - 730 AND run_date)
SELECT market_id, run_date, obs_date, addresses.value AS active_addresses, dollars.value AS onchain_usd
FROM points AS addresses JOIN points AS dollars USING (market_id, run_date, fetched_at, obs_date)
WHERE addresses.feed = 'address_chart' AND dollars.feed = 'usd_chart'
QUALIFY rank() OVER (PARTITION BY market_id ORDER BY run_date DESC, fetched_at DESC) = 1
    AND row_number() OVER (
        PARTITION BY market_id, run_date, fetched_at, obs_date ORDER BY addresses.entry_no, dollars.entry_no
    ) = 1
