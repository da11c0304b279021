WITH quarters AS (
    SELECT *, count(*) OVER (PARTITION BY market_id, quarter_start) AS quarter_rows
    FROM (SELECT market_id, date_trunc('quarter', obs_date)::DATE AS quarter_start, x FROM $log_features)
), samples AS (
    SELECT struct_pack(market_id, quarter_start, quarter_rows) AS series, x FROM quarters WHERE quarter_rows >= 30
)
SELECT series.market_id, series.quarter_start, proxy, series.quarter_rows, selected, loading, explained_variance_ratio
FROM $two_stage_fit
