SELECT market_id, run_date, count(*) AS coin_count, sum(market_cap) AS total_market_cap,
    coalesce(sum(total_volume), 0) AS dollar_volume,
    coalesce(sum(current_price * market_cap ORDER BY cap_rank), 0) / nullif(sum(market_cap ORDER BY cap_rank), 0)
        AS price_index
FROM $top_n_by_cap
GROUP BY ALL
