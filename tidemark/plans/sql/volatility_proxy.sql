WITH winners AS MATERIALIZED $reconcile_snapshots, windows AS (SELECT 30 AS window_rows)
SELECT market_id, obs_date, price_index, volatility FROM $raw_panel_of_winners
