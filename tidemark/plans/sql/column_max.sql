SELECT market_id, proxy, max(value) AS peak_value,
    first(obs_date ORDER BY value DESC, obs_date) FILTER (value IS NOT NULL) AS peak_date
FROM $raw_panel_cells
GROUP BY ALL
