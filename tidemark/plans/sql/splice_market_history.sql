WITH firsts AS MATERIALIZED (
    SELECT market_id, obs_date, is_backfill, price_index FROM $log_lines
    WHERE source_name = 'market'
    QUALIFY row_number() OVER (PARTITION BY market_id, obs_date, is_backfill ORDER BY run_date, line_no) = 1
), seams AS (
    SELECT market_id, obs_date AS seam_date, daily.price_index / history.price_index AS factor
    FROM firsts AS daily JOIN firsts AS history USING (market_id, obs_date)
    WHERE NOT daily.is_backfill AND history.is_backfill AND daily.price_index > 0 AND history.price_index > 0
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY obs_date) = 1
)
SELECT firsts.*, seam_date, coalesce(factor, 1) AS splice_factor,
    price_index * if(is_backfill, splice_factor, 1) AS spliced_price
FROM firsts LEFT JOIN seams USING (market_id)
QUALIFY row_number() OVER (PARTITION BY market_id, obs_date ORDER BY is_backfill) = 1
