WITH winners AS MATERIALIZED $reconcile_snapshots,
windows AS (SELECT unnest([14, 30, 60]) AS window_rows),
variants AS (
    SELECT *,
        [price_index, volatility, search_interest, social_score, dollar_volume, active_addresses, onchain_usd] AS now,
        count(*) OVER (PARTITION BY market_id, window_rows, lag_rows) AS panel_rows
    FROM $panels_of_winners, (SELECT unnest([1, 7, 14]) AS lag_rows)
), samples AS (
    SELECT struct_pack(market_id, window_rows, lag_rows, panel_rows) AS series,
        now || coalesce(lag(now, lag_rows) OVER dates, [0, 0, 0, 0, 0, 0, 0]) AS x
    FROM variants
    WHERE panel_rows >= 30
    WINDOW dates AS (PARTITION BY market_id, window_rows, lag_rows ORDER BY obs_date)
)
SELECT series.*, count(*) FILTER (selected = 'lag')::INT AS lagged_proxies,
    first(explained_variance_ratio) AS explained_variance_ratio
FROM $two_stage_fit
GROUP BY ALL
