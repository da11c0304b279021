SELECT market_id, count(*) AS panel_rows, feature, avg(value) AS feature_mean, stddev_pop(value) AS feature_std
FROM $feature_cells
GROUP BY ALL
