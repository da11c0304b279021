WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY market_id, proxy ORDER BY obs_date) AS seen
    FROM $raw_panel_cells
    WHERE proxy != 'volatility'
), kinds AS (
    SELECT *, count(*) FILTER (value IS NULL) OVER (PARTITION BY market_id, proxy, seen) AS run,
        CASE
            WHEN value IS NOT NULL THEN 'observed'
            WHEN proxy = 'search_interest' AND seen > 0 THEN 'carried'
            ELSE 'zeroed'
        END AS kind
    FROM cells
)
SELECT market_id, proxy, count(*) FILTER (kind = 'observed') AS observed_rows,
    count(*) FILTER (kind = 'carried') AS carried_rows,
    count(*) FILTER (kind = 'zeroed') AS zeroed_rows, max(run) AS longest_filled_run,
    max(obs_date) FILTER (kind = 'observed') AS last_observed
FROM kinds
GROUP BY ALL
