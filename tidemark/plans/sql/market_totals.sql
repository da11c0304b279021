SELECT market_id, run_date, count(*) AS coin_count, count(market_cap) AS capped_coins,
    coalesce(sum(market_cap), 0) AS total_market_cap, coalesce(sum(total_volume), 0) AS dollar_volume,
    sum(weight * weight) AS concentration
FROM (SELECT *, market_cap / nullif(sum(market_cap) OVER (PARTITION BY market_id, run_date), 0) AS weight
    FROM $day_quotes)
GROUP BY ALL
