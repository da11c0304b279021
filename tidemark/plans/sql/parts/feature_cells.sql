-- The features of the logs, one row per feature, with their standard scores.
SELECT *,
    if(min(value) OVER series < max(value) OVER series,
        (value - avg(value) OVER series) / stddev_pop(value) OVER series, 0) AS z
FROM (SELECT market_id, obs_date, f, feature, x[f] AS value FROM $log_features, $feature_names)
WINDOW series AS (PARTITION BY market_id, f)
