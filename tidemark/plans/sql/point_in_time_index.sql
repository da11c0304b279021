WITH features AS MATERIALIZED (SELECT *, row_number() OVER () AS series FROM $log_features),
samples AS (
    SELECT today.series, past.x
    FROM features AS today JOIN features AS past ON today.market_id = past.market_id AND past.row_no <= today.row_no
    WHERE today.row_no >= 30
)
SELECT market_id, obs_date, row_no AS fit_rows, count(*) FILTER (selected = 'lag')::INT AS lagged_proxies,
    sum(if(std > 0, loading * (x[f] - mean) / std, 0)) AS sentiment
FROM features JOIN $two_stage_fit USING (series)
GROUP BY ALL
