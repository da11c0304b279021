WITH winners AS MATERIALIZED $reconcile_snapshots,
calendar AS (
    SELECT market_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS today
    FROM winners
    WHERE source_name = 'market'
    GROUP BY market_id
)
SELECT market_id, today AS obs_date, bool_or(source_name = 'market' AND known.obs_date = today) AS is_market_date,
    arg_max(price_index, known.obs_date) AS price_index,
    arg_max(search_interest, known.obs_date) AS search_interest,
    arg_max(social_score, known.obs_date) AS social_score,
    arg_max(dollar_volume, known.obs_date) AS dollar_volume,
    arg_max(active_addresses, known.obs_date) AS active_addresses,
    arg_max(onchain_usd, known.obs_date) AS onchain_usd,
    (today - max(known.obs_date) FILTER (search_interest IS NOT NULL))::INT AS search_age_days
FROM calendar JOIN winners AS known USING (market_id)
WHERE known.obs_date <= today
GROUP BY market_id, today
