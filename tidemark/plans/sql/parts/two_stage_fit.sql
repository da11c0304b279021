-- Both stages for each series of the caller's `samples` (series, x): one row per series and proxy number `p`.
WITH pairs AS MATERIALIZED (
    SELECT series, i, j, avg(a) AS mean, if(min(a) < max(a), stddev_pop(a), 0) AS std,
        if(min(a) < max(a) AND min(b) < max(b), corr(a, b), 0) AS r
    FROM (
        SELECT series, i, a, unnest(range(1, 15)) AS j, unnest(x) AS b
        FROM (SELECT series, x, unnest(range(1, 15)) AS i, unnest(x) AS a FROM samples)
    )
    GROUP BY series, i, j
), stage_one AS MATERIALIZED (
    WITH matrices AS (FROM pairs)
    SELECT series, i AS f, mean, std, v[i] AS first_loading, if(std > 0, abs(v[i]) * sqrt(eigenvalue), NULL) AS strength
    FROM $leading_component JOIN pairs USING (series)
    WHERE i = j
), choices AS MATERIALIZED (
    SELECT now.series, now.f AS p, now.strength AS corr_current, earlier.strength AS corr_lag,
        if(now.strength >= earlier.strength - 1e-9, now.f, earlier.f) AS f, [now, earlier] AS sides
    FROM stage_one AS now JOIN stage_one AS earlier ON now.series = earlier.series AND earlier.f = now.f + 7
), stage_two AS (
    WITH matrices AS (
        SELECT pairs.series, a.p AS i, b.p AS j, r
        FROM pairs
        JOIN choices AS a ON a.series = pairs.series AND a.f = pairs.i
        JOIN choices AS b ON b.series = pairs.series AND b.f = pairs.j
    )
    SELECT * FROM $leading_component
)
SELECT series, p, f, names.feature AS proxy, corr_current, corr_lag, if(f = p, 'current', 'lag') AS selected, sides,
    mean, std, v[p] AS loading,
    eigenvalue / nullif(count(*) FILTER (std > 0) OVER (PARTITION BY series), 0) AS explained_variance_ratio
FROM choices
JOIN stage_one USING (series, f)
JOIN stage_two USING (series)
JOIN (SELECT f AS p, feature FROM $feature_names) AS names USING (p)
