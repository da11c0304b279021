WITH stored AS (
    SELECT market_id, count(DISTINCT source_name) AS sources,
        count(DISTINCT obs_date) FILTER (source_name = 'market') AS dates
    FROM $log_lines
    GROUP BY market_id
), panels AS (
    SELECT market_id, count(*) AS n, min(obs_date) AS first_date, max(obs_date) AS last_date FROM $proxy_panel
    GROUP BY market_id
)
SELECT market_id, market_name, coalesce(sources, 0)::INT AS sources_present, coalesce(dates, 0) AS market_dates,
    coalesce(n, 0) AS panel_rows, first_date, last_date,
    CASE WHEN sources_present < 4 THEN 'missing_source' WHEN panel_rows < 8 THEN 'too_short' ELSE 'built' END AS outcome
FROM markets FULL JOIN stored USING (market_id) LEFT JOIN panels USING (market_id)
