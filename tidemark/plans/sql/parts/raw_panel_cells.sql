-- The unscaled panel of the logs, one row per proxy.
WITH winners AS MATERIALIZED $reconcile_snapshots, windows AS (SELECT 30 AS window_rows)
SELECT market_id, obs_date, proxy, value
FROM $raw_panel_of_winners
UNPIVOT INCLUDE NULLS (value FOR proxy IN (
    price_index, volatility, search_interest, social_score, dollar_volume, active_addresses, onchain_usd
))
