WITH dates AS MATERIALIZED (SELECT DISTINCT source_name, market_id, obs_date FROM $log_lines),
gaps AS (
    SELECT source_name, market_id,
        lag(obs_date) OVER (PARTITION BY source_name, market_id ORDER BY obs_date) + 1 AS gap_start,
        obs_date - 1 AS gap_end
    FROM dates
    QUALIFY gap_start <= gap_end
)
SELECT *, (gap_end - gap_start + 1)::INT AS gap_days,
    (
        SELECT count(*) FROM dates
        WHERE dates.source_name = 'market' AND dates.market_id = gaps.market_id
            AND obs_date BETWEEN gap_start AND gap_end
    ) AS market_dates_hit
FROM gaps
