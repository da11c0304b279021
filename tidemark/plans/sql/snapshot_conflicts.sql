SELECT market_id, obs_date, proxy, count(*) AS line_count, count(DISTINCT [value]) AS value_count,
    first(value ORDER BY is_backfill, run_date, line_no) AS kept_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT DISTINCT * FROM $log_lines)
UNPIVOT INCLUDE NULLS (value FOR proxy IN (
    price_index, dollar_volume, active_addresses, onchain_usd, search_interest, social_score
))
WHERE source_name || '.' || proxy IN (
    'market.price_index', 'market.dollar_volume', 'onchain.active_addresses', 'onchain.onchain_usd',
    'search.search_interest', 'social.social_score'
)
GROUP BY ALL
HAVING value_count > 1
